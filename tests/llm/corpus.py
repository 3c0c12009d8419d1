"""Helpers for generating synthetic text and small corpus tables."""

import random
import re

from pyspark.sql import functions as F

from ledgerscore.sources.tables import create_local_df

SYLLABLES = "ba be bo da di fu ga ke lo ma mi no pe ra ri su ta te vo zu é ñ".split()


def words(count, seed):
    """Generate random synthetic words in which repeated bigrams are rare."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count, seed):
    return " ".join(words(count, seed))


def replace_random_words(text, count, seed):
    """Replace ``count`` randomly chosen words in ``text`` with new ones."""
    tokens = text.split(" ")
    for position, word in zip(
        random.Random(seed).sample(range(len(tokens)), count),
        words(count, f"new {seed}"),
    ):
        tokens[position] = f"{word}x"
    return " ".join(tokens)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_docs_df(spark, texts, conflicting_columns=(), key="doc_id"):
    """Build a DataFrame from (id, text) pairs or from texts numbered from 0.

    Each name in ``conflicting_columns`` is added as a dummy column to test for column name collisions.
    """
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    df = create_local_df(spark, rows, f"{key} BIGINT, text STRING")
    return df.select("*", *(F.lit("other").alias(name) for name in conflicting_columns))


def find_connected_components(ids, edges):
    """Map each id to its connected component using minimum-label propagation."""
    components = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)
