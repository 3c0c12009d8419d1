"""Test edit fingerprints and near-duplicate clustering against full-matrix edit distance."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscore.llm.edit_distance import to_code_points, is_within_edit_distance
from ledgerscore.llm.edit_fingerprints import (
    RandomWalk,
    cluster_by_edit_distance,
    fingerprint_texts,
)
from ledgerscore.sources.tables import create_local_df
from tests.llm.corpus import (
    make_docs_df,
    prose,
    find_connected_components,
    collect_sorted_rows,
)


def distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        previous_row = row
    return previous_row[-1]


def apply_random_edits(text, n_edits, seed):
    rng = random.Random(seed)
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "#", f"#{text[position]}"])
            + text[position + 1 :]
        )
    return text


@given(st.text("ab😀", max_size=25), st.text("ab😀", max_size=25), st.integers(0, 26))
@settings(deadline=None, max_examples=300)
def test_edit_distance_threshold_matches_reference(left, right, max_distance):
    assert is_within_edit_distance(left, right, max_distance) == (
        distance(left, right) <= max_distance
    )


def test_samples_estimate_hamming_distance_of_full_walk_embeddings():
    errors, similarities = [], []
    for seed in range(40):
        walk, text = RandomWalk(seed), prose(400, seed)
        pair = [to_code_points(text), to_code_points(apply_random_edits(text, 3, seed))]
        left, right = (
            np.repeat(codes, np.diff(steps, prepend=0))
            for codes, steps in zip(pair, walk.departures(pair))
        )
        similarities.append(
            np.sum(left[: len(right)] == right[: len(left)])
            / max(len(left), len(right))
        )
        errors.append(np.mean(np.equal(*walk.samples(pair))) - similarities[-1])
        assert len(left) == pytest.approx(2 * len(text), rel=0.2)

    assert np.abs(errors).max() < 0.15 and abs(np.mean(errors)) < 0.02
    assert np.median(similarities) > 0.9


def test_similarity_tracks_fraction_of_unchanged_text(spark):
    text = prose(100_000, "one")
    other = prose(100_000, "other")
    pairs = [
        (text, text),
        (text, "#" + text),
        (text, text[: len(text) // 2] + other[: len(text) // 2]),
        (text, other),
    ]
    df = create_local_df(
        spark, [*pairs, (None, ""), ("", "a")], "text STRING, other STRING"
    )
    df = df.selectExpr(
        "*", "bigint(NULL) AS doc_id", "1 AS fingerprint", "2 AS near_other"
    )

    results = fingerprint_texts(df, ["other"]).collect()

    assert [row.near_other for row in results] == pytest.approx(
        [1, 1, 0.53, 0.07, 1, 0], abs=0.12
    )
    assert [row.other_is_copy for row in results] == [
        True,
        True,
        False,
        False,
        True,
        False,
    ]
    assert (
        len({row.fingerprint for row in results[:4]} | {results[0].other_fingerprint})
        == 1
    )
    assert fingerprint_texts(df.limit(0)).collect() == []


def test_clusters_match_brute_force_and_edge_case_rows_are_singletons(spark):
    originals = [prose(300, i) for i in range(30)]
    texts = [
        *originals,
        *(
            apply_random_edits(original, 1 + i % 10, i)
            for i, original in enumerate(originals)
        ),
    ]
    texts += [original[:-40] + "#" * 40 for original in originals[:5]] + [originals[0]]
    pairs = combinations(enumerate(texts), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if is_within_edit_distance(a, b, max(len(a), len(b)) // 100)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (102, ""),
        (103, "twice"),
        (103, "twice"),
        (None, originals[0]),
    ]

    clusters_df = cluster_by_edit_distance(
        make_docs_df(
            spark,
            [*enumerate(texts), *edge_cases],
            ["fingerprint", "signature", "buckets"],
        )
    )

    expected = [
        *find_connected_components(range(len(texts)), edges).items(),
        *((doc_id, doc_id) for doc_id, _ in edge_cases),
    ]
    assert (
        collect_sorted_rows(clusters_df.drop("fingerprint"))
        == sorted(expected, key=repr)
        and len(edges) == 32
    )


def make_long_text_pairs():
    """Pair synthetic texts with deliberately corrupted copies: per length, four at the edit limit and one well above it."""
    cases = [
        (length, edit_rate)
        for length in (5_000, 20_000, 50_000, 120_000)
        for edit_rate in (0.01,) * 4 + (0.013,)
    ]
    texts = [
        (prose(length // 5, seed)[:length], int(length * edit_rate))
        for seed, (length, edit_rate) in enumerate(cases)
    ]
    return [
        (text, apply_random_edits(text, n_edits, seed))
        for seed, (text, n_edits) in enumerate(texts)
    ]


def test_clusters_long_near_duplicates_with_scattered_edits(spark):
    results = cluster_by_edit_distance(
        make_docs_df(spark, [text for pair in make_long_text_pairs() for text in pair])
    ).collect()

    duplicate_pairs = sorted(
        (row.component_id, row.doc_id)
        for row in results
        if row.component_id != row.doc_id
    )
    assert len(duplicate_pairs) == 16 and duplicate_pairs == [
        (2 * i, 2 * i + 1) for i in range(20) if i % 5 < 4
    ]
    assert {len(row.fingerprint) for row in results} == {1024}


def test_detects_long_near_duplicate_pairs_with_scattered_edits(spark):
    df = create_local_df(
        spark, make_long_text_pairs(), "text STRING, other STRING"
    ).selectExpr("*", "1L AS doc_id")

    duplicate_flags = [
        row.other_is_copy for row in fingerprint_texts(df, ["other"]).collect()
    ]

    assert (
        sum(duplicate_flags) == 16
        and duplicate_flags == [True, True, True, True, False] * 4
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_edit_distance(make_docs_df(spark, [])).collect() == []
