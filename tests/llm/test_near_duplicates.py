"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import duckdb
import pytest

from ledgerscore import definitions
from ledgerscore.llm import jobs, linking
from ledgerscore.llm.components import connected_components
from ledgerscore.llm.minhash import min_matching_hashes, rows_per_band
from ledgerscore.llm.near_duplicates import cluster_near_duplicates
from ledgerscore.operators import joins
from ledgerscore.sources.tables import create_local_df
from tests.llm.corpus import (
    make_docs_df,
    prose,
    find_connected_components,
    collect_sorted_rows,
    split_words,
    replace_random_words,
    words,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def cluster_duplicates_brute_force(texts, threshold_pct):
    shingle_sets = []
    for text in texts:
        tokens = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        shingle_sets.append(
            {
                tuple(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    components = find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    ]


def test_sample_corpus_matches_sql_definition(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(definitions.render_sql("near_duplicates")).fetchall()

    assert sorted(jobs.near_duplicates(spark, sample_dir).collect()) == sorted(expected)
    assert sum(not kept for *_, kept in expected) > 50


def test_large_near_threshold_groups_and_chains_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "CELL_LOAD", 6)
    monkeypatch.setattr(linking, "BLOCK_LOAD", 12)
    base_text = prose(130, "base")
    chain_words = words(300, "chain")
    variant_text = replace_random_words(base_text, 4, "rival")
    texts = [replace_random_words(base_text, 1 + seed % 3, seed) for seed in range(120)]
    texts += [f"{variant_text} {word}" for word in words(40, "tails")]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    random.Random(0).shuffle(texts)
    expected = cluster_duplicates_brute_force(texts, 85)

    assert (
        sorted(cluster_near_duplicates(make_docs_df(spark, texts), 0.85).collect())
        == expected
    )
    assert 20 < sum(kept for *_, kept in expected) < 100


def test_skips_block_comparison_for_documents_sharing_only_a_passage(
    spark, monkeypatch
):
    monkeypatch.setattr(
        linking, "_compare_blocks", lambda *_: pytest.fail("blocks were compared")
    )
    texts = [f"{prose(100, 'passage')} {prose(12, seed)}" for seed in range(1500)]

    assert (
        cluster_near_duplicates(make_docs_df(spark, texts), 0.85).filter("kept").count()
        == 1500
    )


def test_handles_edge_case_rows_and_exact_threshold_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    boundary_words = words(24, "edge")
    long_text = prose(150_000, "long")
    texts = [
        None,
        "",
        " \n",
        "",
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        long_text,
        f"{long_text} more",
        long_text[:400_000],
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:21]),
        " ".join(boundary_words[4:]),
        "x " * 9,
        "x " * 5,
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "a b")]
    conflicting_columns = ["component_id", "kept", "text_hash", "digest", "bucket"]

    actual = cluster_near_duplicates(
        make_docs_df(spark, rows, conflicting_columns), 0.85
    )

    expected = cluster_duplicates_brute_force(texts, 85)
    assert [row[2] for row in expected[12:15]] == [12, 12, 14]
    assert collect_sorted_rows(actual) == sorted(
        [*expected, expected[5], (None, 1, None, False)], key=repr
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_connected_components_handles_paths_and_high_degree_nodes_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 900)),
        (7, 7),
        (1000, 1001),
        (1001, 1000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    actual = connected_components(
        create_local_df(spark, [*edges, (None, 3)], "one BIGINT, other BIGINT")
    )

    assert sorted(actual.collect()) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_derives_band_size_and_min_matching_hashes_from_false_negative_rate():
    assert rows_per_band(0.85, 192, 5e-7) == 6 and rows_per_band(0.8, 192, 5e-7) == 5
    assert (
        min_matching_hashes(0.5, 4, 0.07) == 1
        and min_matching_hashes(1.0, 192, 1e-6) == 192
    )
    with pytest.raises(ValueError, match="hashes miss"):
        rows_per_band(0.01, 192, 1e-6)
