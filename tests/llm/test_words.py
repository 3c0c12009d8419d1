"""Tests for the vectorized tokenizer against a regex reference implementation."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscore.llm.words import (
    tokenize_normalized,
    split_batches,
    tokenize_whitespace,
)
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab\x00 \t\n\x0b\x1c\xa0é😀.", max_size=60),
    min_size=1,
    max_size=6,
)


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_match_iff_tokens_match(texts, width):
    expected = [split_words(text) for text in texts]
    shingles = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in expected
    ]

    actual = tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    hashes, offsets = actual.shingles(width, keep_short=True)

    assert actual.strings().to_pylist() == sum(expected, [])
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(doc_shingles) for doc_shingles in shingles
    ]
    pairs = set(zip(sum(shingles, []), hashes.tolist(), strict=True))
    assert len(pairs) == len(set(sum(shingles, []))) == len(set(hashes.tolist()))


def test_normalized_tokens_ignore_case_and_punctuation_and_track_char_offsets():
    text = "«Émile» said—“IT’S 4.0”\xa0ok。Done €5"

    actual = tokenize_normalized(pa.array([None, text]))

    assert actual.strings().to_pylist() == [
        "émile",
        "said",
        "it",
        "s",
        "4",
        "0",
        "ok",
        "done",
        "€5",
    ]
    assert actual.char_span(1, 1, 4) == re.search("said—“IT’S", text).span()


def test_split_batches_keeps_all_rows_intact():
    batch = pa.record_batch({"text": ["a" * 30, None, "b", "", "c" * 9, "d"]})

    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches([batch, batch[:0]], limit=10)
    ]

    assert chunks == [["a" * 30], [None, "b", "", "c" * 9], ["d"]]
