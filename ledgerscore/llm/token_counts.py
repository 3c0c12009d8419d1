"""Compute document lengths in flat token files, which have an end-of-document token but no index.

Files are split into blocks at fixed offsets, and each block is scanned for separators in one vectorized
comparison. A prefix scan over the block summaries then gives each block the number of preceding documents
and the start offset of the current document, even if it spans many blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.errors import InputError
from ledgerscore.llm.binary_files import list_files, open_file
from ledgerscore.llm.frames import join_lookup, prefix_scan
from ledgerscore.sources.workspace import materialize

_BLOCKS_PER_TASK = 16
_BLOCKS_PER_LANE = 4096


def read_document_lengths(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Return one row per document in the files under ``path``, which contain integers of NumPy type ``dtype``.

    The columns are ``path``, ``doc_no`` (zero-based within its file), ``start`` (the offset of its first token),
    ``n_tokens`` (excluding the separator) and ``terminated``. Consecutive separators delimit an empty document.
    Tokens after the last separator form an unterminated document. Empty files produce no rows, and a file that
    ends mid-token raises ``InputError``. Every byte is read once, and no tokens are shuffled.
    """
    token_bytes = np.dtype(dtype).itemsize
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"the separator {separator} is no value of {dtype}")
    files = list_files(spark, path).selectExpr(
        "*", f"ceil(length / {token_bytes * block_tokens}) AS blocks"
    )
    total_blocks, truncated_path = files.selectExpr(
        "coalesce(sum(blocks), 0)",
        f"min(path) FILTER (WHERE length % {token_bytes} > 0)",
    ).first()
    if truncated_path:
        raise InputError(f"{truncated_path} ends within a token of {token_bytes} bytes")

    def find_document_ends(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            offset = block["block"] * block_tokens
            file_tokens = block["length"] // token_bytes
            with open_file(block["path"]) as file:
                tokens = np.frombuffer(
                    file.read_at(
                        min(block_tokens, file_tokens - offset) * token_bytes,
                        offset * token_bytes,
                    ),
                    dtype,
                )
            ends = offset + np.flatnonzero(tokens == separator)
            if offset + len(tokens) == file_tokens and tokens[-1] != separator:
                ends = np.append(ends, file_tokens)
            summary = {
                "path": block["path"],
                "block": block["block"],
                "size": file_tokens,
                "documents": len(ends),
            }
            next_start = pa.array(
                [int(ends[-1]) + 1 if len(ends) else None], pa.int64()
            )
            yield pa.record_batch(
                {
                    **{k: [v] for k, v in summary.items()},
                    "next_start": next_start,
                    "ends": [ends],
                }
            )

    blocks = files.selectExpr(
        "path", "length", "explode(sequence(0, blocks - 1)) AS block"
    )
    n_partitions = max(
        total_blocks // _BLOCKS_PER_TASK,
        min(total_blocks, spark.sparkContext.defaultParallelism),
        1,
    )
    schema = "path STRING, block BIGINT, size BIGINT, documents BIGINT, next_start BIGINT, ends ARRAY<BIGINT>"
    scanned_blocks = materialize(
        blocks.repartition(n_partitions).mapInArrow(find_document_ends, schema)
    )

    summaries = scanned_blocks.selectExpr(
        "path",
        "block",
        "documents",
        "next_start",
        f"block DIV {_BLOCKS_PER_LANE} AS lane",
    )
    prefix_stats = prefix_scan(
        summaries, "path", "lane", ["block"], sums=["documents"], maxima=["next_start"]
    )
    prefix_stats = prefix_stats.select(
        "path", "block", "documents_before", "next_start_before"
    )
    starts_expr = (
        "concat(array(coalesce(next_start_before, 0)), transform(ends, end -> end + 1))"
    )
    doc_bounds = join_lookup(
        scanned_blocks, prefix_stats, ["path", "block"]
    ).withColumn("starts", F.expr(starts_expr))
    spans = F.posexplode(
        F.slice(F.arrays_zip("starts", "ends"), 1, F.size("ends"))
    ).alias("place", "span")
    return doc_bounds.select("path", "size", "documents_before", spans).selectExpr(
        "path",
        "documents_before + place AS doc_no",
        "span.starts AS start",
        "span.ends - span.starts AS n_tokens",
        "span.ends < size AS terminated",
    )
