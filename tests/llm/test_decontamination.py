"""Test benchmark contamination detection against full-matrix alignment and substring search. Items are synthetic."""

import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscore.llm import decontamination, jobs
from ledgerscore.llm.alignment import local_alignment
from ledgerscore.llm.decontamination import (
    ContaminationConfig,
    select_seeds,
    find_benchmark_matches,
    flag_contamination,
)
from ledgerscore.operators import joins
from tests.llm.corpus import (
    make_docs_df,
    prose,
    collect_sorted_rows,
    replace_random_words,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def reference_alignment_score(item, text):
    previous_row = [0] * (len(text) + 1)
    best_score = 0
    for item_word in item:
        row = [0]
        for j, text_word in enumerate(text):
            row.append(
                max(
                    0,
                    previous_row[j] + (2 if item_word == text_word else -1),
                    previous_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        previous_row = row
        best_score = max(best_score, *row)
    return best_score


def find_leaks_brute_force(texts, items):
    pairs = product(enumerate(map(str.split, texts)), enumerate(map(str.split, items)))
    scores = (
        (doc_id, item_id, reference_alignment_score(item, text), len(item))
        for (doc_id, text), (item_id, item) in pairs
    )
    return {
        row[:3]
        for row in scores
        if row[2] >= 2 * ContaminationConfig().words_needed(row[3])
    }


def replace_words_at(text, positions):
    """Replace the words at ``positions`` to create a synthetic, deliberately corrupted copy of ``text``."""
    return " ".join(
        "changed" if position in positions else word
        for position, word in enumerate(text.split())
    )


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_local_alignment_matches_reference(item, text):
    score, start, end = local_alignment(np.array(item), np.array(text))

    assert (
        score
        == reference_alignment_score(item, text)
        == reference_alignment_score(item, text[start:end])
    )


def test_sample_contamination_flags_match_substring_search(spark, sample_dir):
    items, docs = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("benchmark", "documents")
    )
    item_texts = [" ".join(item["text"].split()) for item in items]
    expected = {
        doc["doc_id"]: any(map(" ".join(doc["text"].split()).__contains__, item_texts))
        for doc in docs
    }

    assert {
        row.doc_id: row.contaminated
        for row in jobs.benchmark_leaks(spark, sample_dir).collect()
    } == expected
    assert sum(expected.values()) > 10


def test_edited_copy_scores_match_all_pairs_alignment(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    items = [prose(40, f"item {i}") for i in range(3)]
    item_words = items[0].split()
    copies = [
        replace_random_words(items[n_edits % 3], n_edits, n_edits)
        for n_edits in range(25)
    ]
    copies += [
        " ".join(item_words[:15] + words(6, "added") + item_words[18:]),
        " ".join(item_words[:20]),
        " ".join(item_words[:19]),
    ]
    texts = [
        f"{prose(37 * i, i)} {copy} {prose(50, -i - 1)}"
        for i, copy in enumerate(copies)
    ]
    pairs = product(enumerate(map(str.split, texts)), enumerate(map(str.split, items)))
    scores = [
        (doc_id, item_id, reference_alignment_score(item, text))
        for (doc_id, text), (item_id, item) in pairs
    ]

    matches_df = find_benchmark_matches(
        make_docs_df(spark, texts), make_docs_df(spark, items, key="item_id")
    )

    expected = [row for row in scores if row[2] >= 40]
    rows = set(matches_df.select("doc_id", "item_id", "score").collect())
    assert (
        set(expected) < rows <= {row for row in scores if row[2] >= 26}
        and 12 < len(expected) < 22
    )


@pytest.mark.parametrize("repeats", [1, 25])
def test_detects_copies_with_every_fourth_word_replaced(spark, repeats):
    items = [prose(40, f"item {i}") for i in range(8)]
    copies = [
        replace_words_at(item, range(i % 4, 40, 4)) for i, item in enumerate(items)
    ] * repeats
    texts = [
        f"{prose(i % 9, i)} {copy} {prose(5, -i - 1)}" for i, copy in enumerate(copies)
    ]

    matches_df = find_benchmark_matches(
        make_docs_df(spark, texts), make_docs_df(spark, items, key="item_id")
    )

    rows = set(matches_df.select("doc_id", "item_id", "score").collect())
    assert len(rows) == len(texts) and rows == find_leaks_brute_force(texts, items)


def test_detects_frequent_item_with_correct_offsets_in_each_document(spark):
    item = prose(30, "popular")
    reformatted = item.upper().replace(" ", ",\n")
    texts = [f"«{prose(i, i)}» {reformatted}. The end" for i in range(200)]

    matches = find_benchmark_matches(
        make_docs_df(spark, texts), make_docs_df(spark, [item], key="item_id")
    ).collect()

    assert [
        (row.similarity, texts[row.doc_id][row.start : row.end]) for row in matches
    ] == [(1.0, reformatted)] * 200


def test_detects_thirteen_word_overlap_with_long_item_regardless_of_frequency(spark):
    item = words(200, "long item")
    texts = [f"{prose(9, i)} {' '.join(item[50 : 62 + i % 2])}" for i in range(40)]

    matches_df = find_benchmark_matches(
        make_docs_df(spark, texts), make_docs_df(spark, [" ".join(item)], key="item_id")
    )

    assert sorted(row.doc_id for row in matches_df.collect()) == list(range(1, 40, 2))


@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(1, 5), st.sampled_from([1, 99])),
        min_size=1,
        max_size=50,
    )
)
@settings(deadline=None, max_examples=500)
def test_every_minimum_match_window_retains_enough_seeds(seed_counts):
    seeds, corpus_counts, benchmark_counts = zip(*seed_counts)

    required_hits = select_seeds(
        seeds, corpus_counts, benchmark_counts, ContaminationConfig()
    )

    window_size = math.ceil(ContaminationConfig().words_needed(len(seeds) + 2)) - 2
    for start in range(len(seeds) - window_size + 1):
        selected_seeds = required_hits.keys() & seeds[start : start + window_size]
        assert len(selected_seeds) >= min(
            required_hits[seed] for seed in selected_seeds
        )


def test_shared_boilerplate_does_not_generate_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_align = decontamination._align

    def align_spy(tasks_df, config):
        candidate_counts.append(tasks_df.selectExpr("sum(size(candidates))").first()[0])
        return original_align(tasks_df, config)

    monkeypatch.setattr(decontamination, "_align", align_spy)
    boilerplate = prose(12, "stock")
    items = [f"{boilerplate} own{i} {prose(30, f'item {i}')}" for i in range(60)]
    texts = [items[0], replace_random_words(items[1], 6, 1), f"{boilerplate} own2"]
    texts += [f"{boilerplate} {prose(20, i)}" for i in range(60)]

    matches_df = find_benchmark_matches(
        make_docs_df(spark, texts), make_docs_df(spark, items, key="item_id")
    )

    assert collect_sorted_rows(matches_df.select("doc_id", "item_id")) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ] and candidate_counts == [3]


@pytest.mark.parametrize("sharing", [16, 17, 60])
def test_detects_copies_with_intact_seeds_only_in_boilerplate(spark, sharing):
    boilerplate = prose(10, "stock")
    items = []
    texts = []
    for i in range(sharing):
        prefix = prose(i % 3 * 6, f"before {i}")
        suffix = prose(18, f"after {i}")
        items.append(f"{prefix} {boilerplate} {suffix}")
        copy = f"{replace_words_at(prefix, range(2, 12, 3))} {boilerplate} {replace_words_at(suffix, range(0, 18, 3))}"
        texts += [f"{prose(i, i)} {copy}", f"{boilerplate} {prose(20, -i - 1)}"]

    matches_df = find_benchmark_matches(
        make_docs_df(spark, texts), make_docs_df(spark, items, key="item_id")
    )

    rows = set(matches_df.select("doc_id", "item_id", "score").collect())
    assert len(rows) == sharing and rows == find_leaks_brute_force(texts, items)


def test_detects_templated_items_with_different_numbers(spark):
    items = [
        f" {number} ".join(prose(6, part) for part in range(5)) for number in range(41)
    ]

    matches_df = find_benchmark_matches(
        make_docs_df(spark, items[-1:]), make_docs_df(spark, items[:-1], key="item_id")
    )

    assert sorted(row.item_id for row in matches_df.collect()) == list(range(40))


def test_handles_edge_case_rows(spark):
    item = prose(20, "item")
    items = [(4, item), (3, item), (3, item), (5, None), (6, ""), (None, "a b c")]
    items += [(7, "two words"), (8, "just four short words")]
    rows = [
        (1, None),
        (2, ""),
        (3, f"{prose(150_000, 'long')} {item}"),
        (4, item),
        (4, item),
        (None, item),
    ]
    rows += [
        (5, "two words a b c"),
        (6, "Just four short words!"),
        (7, "just four short lines"),
    ]
    conflicting_columns = ["seed", "item_id", "similarity", "text_hash"]

    result_df = flag_contamination(
        make_docs_df(spark, rows, conflicting_columns),
        make_docs_df(spark, items, ["words"], "item_id"),
    )

    clean = (False, 0, None, None)
    contaminated = (True, 2, 3, 1.0)
    assert collect_sorted_rows(result_df) == [
        *[
            (1, *clean),
            (2, *clean),
            (3, *contaminated),
            (4, *contaminated),
            (4, *contaminated),
        ],
        *[(5, *clean), (6, True, 1, 8, 1.0), (7, *clean), (None, *clean)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_benchmark_matches(
            make_docs_df(spark, ["a b c"]), make_docs_df(spark, [], key="item_id")
        ).collect()
        == []
    )
    assert (
        flag_contamination(
            make_docs_df(spark, []), make_docs_df(spark, ["a b c"], key="item_id")
        ).collect()
        == []
    )
