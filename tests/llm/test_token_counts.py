"""Tests for the EOS token scan against a token-by-token reference implementation."""

from pathlib import Path

import numpy as np
import pytest

from ledgerscore.errors import InputError
from ledgerscore.llm import token_counts
from ledgerscore.llm.token_counts import read_document_lengths

EOS_TOKEN_ID = 0x0100


def reference_document_spans(file_name, tokens):
    rows, start = [], 0
    for position, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            rows.append((file_name, len(rows), start, position - start, True))
            start = position + 1
    return rows + [(file_name, len(rows), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(("dtype", "block_tokens"), [("<u2", 7), (">u4", 1 << 22)])
def test_merges_document_spans_across_blocks_and_block_groups(
    spark, tmp_path, monkeypatch, dtype, block_tokens
):
    monkeypatch.setattr(token_counts, "_BLOCKS_PER_LANE", 3)
    files = {
        # Adjacent tokens 0 and 1 contain the EOS byte pattern at an unaligned offset.
        "mixed 100%.bin": np.random.default_rng(0)
        .choice([0, 1, 1, 0, EOS_TOKEN_ID], 500)
        .tolist(),
        "long.bin": [5] * 100 + [EOS_TOKEN_ID] + [5] * 4 + [EOS_TOKEN_ID] * 7,
        "open.bin": [5] * 70,
        "only.bin": [EOS_TOKEN_ID],
        "empty.bin": [],
    }
    for file_name, tokens in files.items():
        np.array(tokens, dtype).tofile(tmp_path / file_name)

    actual = read_document_lengths(
        spark, str(tmp_path), EOS_TOKEN_ID, dtype, block_tokens
    ).collect()

    expected = [
        row
        for file_name, tokens in files.items()
        for row in reference_document_spans(file_name, tokens)
    ]
    assert sorted((Path(row.path).name, *row[1:]) for row in actual) == sorted(expected)


def test_empty_directory_returns_no_documents_and_truncated_file_raises(
    spark, tmp_path
):
    assert read_document_lengths(spark, str(tmp_path), EOS_TOKEN_ID).collect() == []

    (tmp_path / "torn.bin").write_bytes(b"abc")
    with pytest.raises(InputError, match="torn.bin"):
        read_document_lengths(spark, str(tmp_path), EOS_TOKEN_ID)
