"""Tests for source mixing, and for apportionment against a seat-by-seat reference implementation."""

from collections import Counter
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscore.errors import InputError
from ledgerscore.llm import jobs
from ledgerscore.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from ledgerscore.llm.mixing import plan_source_mix, materialize_shards
from ledgerscore.sources.tables import create_local_df, read_table
from tests.llm.corpus import prose, collect_sorted_rows, split_words


def make_source_docs_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, source STRING, text STRING")


def reference_apportion(seats, votes, caps):
    allocated = [0] * len(votes)
    for _ in range(seats):
        if eligible := [
            party
            for party, cap in enumerate(caps)
            if votes[party] and allocated[party] < cap
        ]:
            allocated[
                max(
                    eligible,
                    key=lambda party: Fraction(votes[party], 2 * allocated[party] + 1),
                )
            ] += 1
    return allocated


@given(
    st.integers(0, 80),
    st.lists(st.tuples(st.integers(0, 15), st.integers(0, 40)), min_size=1, max_size=6),
)
@settings(deadline=None, max_examples=300)
def test_sainte_lague_allocation_matches_reference(seats, parties):
    votes, caps = zip(*parties)

    assert allocate_sainte_lague(
        seats, np.array(votes, float), np.array(caps)
    ).tolist() == reference_apportion(seats, votes, caps)


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(
        120, np.array([3.0, 1, 2]), np.array([30.0, 100, 50])
    ).tolist() == [30, 40, 50]
    assert allocate_capped_shares(
        120, np.array([3.0, 0]), np.array([30.0, 100])
    ).tolist() == [30, 0]


def test_sample_mix_meets_targets_regardless_of_partitioning(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )

    mix = jobs.source_mix(spark, sample_dir).toArrow().sort_by("doc_id")

    rows = mix.to_pandas()
    sources = rows.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert rows["size"].tolist() == [len(split_words(text)) for text in texts]
    assert (sources["size"] == sources.source_size).all() and (
        rows.taken <= 2 * rows["size"]
    ).all()
    assert sources.target.sum() == pytest.approx(1.5 * rows["size"].sum())
    assert sources.taken.tolist() == pytest.approx(sources.target.tolist(), rel=0.005)
    target_per_weight = (sources.target / np.resize([3, 1, 2], len(sources)))[
        sources.target < 2 * sources["size"]
    ]
    assert target_per_weight.tolist() == pytest.approx(
        [target_per_weight.max()] * len(target_per_weight)
    )
    repartitioned_docs = read_table(spark, sample_dir, "documents").repartition(5)
    assert jobs.plan_standard_mix(repartitioned_docs).toArrow().sort_by("doc_id") == mix


def test_shards_meet_quotas_without_repeating_tokens_within_an_epoch(spark):
    docs = make_source_docs_df(
        spark, [(doc_id, "abc"[doc_id % 3], "word " * 100) for doc_id in range(120)]
    )

    mix = plan_source_mix(
        docs, {"a": 3, "b": 1, "c": 2}, block_tokens=4, shard_blocks=600
    )

    quotas = {
        (shard, source): 100 * weight
        for shard in range(5)
        for source, weight in zip("abc", (3, 1, 2))
    }
    pieces = mix.pieces.collect()
    tokens = [
        (piece, token) for piece in pieces for token in range(piece.start, piece.end)
    ]
    assert (
        mix.block_tokens == 4
        and {row[:2]: row.quota for row in mix.quotas.collect()} == quotas
    )
    assert Counter((piece.shard, piece.source) for piece, _ in tokens) == {
        key: 4 * n for key, n in quotas.items()
    }
    assert len({(piece.doc_id, token, piece.epoch) for piece, token in tokens}) == len(
        tokens
    )
    assert Counter((piece.source, piece.epoch) for piece, _ in tokens)["a", 0] == 4000
    reseeded_mix = plan_source_mix(
        docs, {"a": 3, "b": 1, "c": 2}, block_tokens=4, shard_blocks=600, seed=1
    )
    assert sorted(reseeded_mix.pieces.collect()) != sorted(pieces)


def test_materialized_shards_contain_exactly_the_planned_tokens(spark):
    texts = {
        doc_id: f" {prose(17 * doc_id, doc_id)}\n\t{prose(5, -doc_id)} "
        for doc_id in range(30)
    }
    texts[30] = prose(120_000, "long")
    rows = [
        (doc_id, ["a", "b", None][doc_id % 3], text) for doc_id, text in texts.items()
    ]
    docs = make_source_docs_df(
        spark,
        [
            *rows,
            rows[4],
            (5, "a", "shorter"),
            (31, "a", None),
            (32, "b", ""),
            (None, "a", "x"),
        ],
    )
    docs = docs.selectExpr("*", "1 AS pieces", "2 AS shard")
    mix = plan_source_mix(docs, {"a": 3, "b": 1, None: 2}, budget=1.5, shard_blocks=500)

    actual = materialize_shards(docs, mix).collect()

    assert sorted((row[:-1] for row in actual), key=repr) == collect_sorted_rows(
        mix.pieces
    )
    tokens = {doc_id: split_words(text) for doc_id, text in texts.items()}
    assert all(
        split_words(row.text) == tokens[row.doc_id][row.start : row.end]
        for row in actual
    )
    assert all(row.text in texts[row.doc_id] for row in actual)
    assert sorted(shard for shard, _ in groupby(row.shard for row in actual)) == sorted(
        {row.shard for row in actual}
    )
    assert (
        materialize_shards(docs.limit(0), plan_source_mix(docs.limit(0), {})).collect()
        == []
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "é", "a b"),
        (1, "é", "a b"),
        (1, "é", "a"),
        (2, None, "w " * 300_000),
        (3, "Z", None),
        (4, "Z", ""),
    ]
    docs = make_source_docs_df(spark, [*rows, (5, "a", "x"), (None, "a", "y")])
    docs = docs.selectExpr("*", "7 AS size", "8 AS target", "9 AS lane")

    *small_docs, large_doc = collect_sorted_rows(
        jobs.plan_standard_mix(docs).selectExpr("size", "* EXCEPT (size)")
    )

    assert small_docs == [
        (0, 3, 0, 0, 0, "Z"),
        (0, 4, 0, 0, 0, "Z"),
        (1, 5, 1, 2, 2, "a"),
        (2, 1, 2, 4, 4, "é"),
    ]
    assert large_doc == (
        300_000,
        2,
        300_000,
        449_998.5,
        pytest.approx(449_998.5, rel=1e-3),
        None,
    )


def test_empty_input_returns_empty_mix_and_exceeding_max_sources_raises(spark):
    assert jobs.plan_standard_mix(make_source_docs_df(spark, [])).collect() == []
    with pytest.raises(InputError, match="max_sources"):
        plan_source_mix(
            make_source_docs_df(spark, [(1, "a", "x"), (2, "b", "y")]),
            {},
            max_sources=1,
        )
