"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscore.llm.words import SLICE_BYTES, split_batches
from ledgerscore.operators.joins import (
    is_broadcastable,
    skew_aware_join,
    sparse_left_join,
)
from ledgerscore.session import PERFORMANCE_DEFAULTS, set_defaults
from ledgerscore.sources.workspace import materialize

# Limit the Arrow batch size, since the JVM and the Python worker each hold several copies of a batch.
CORPUS_DEFAULTS = {
    **PERFORMANCE_DEFAULTS,
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def select_id_and_text(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select only the id and text columns to avoid name collisions with an operator's internal columns."""
    return docs.select(F.col(id_col).cast("long"), F.col("text").cast("string"))


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to Arrow batches with about ``batch_bytes`` bytes of ``text``. Individual texts are never split."""
    set_defaults(df.sparkSession, CORPUS_DEFAULTS)
    return df.mapInArrow(
        lambda batches: map(func, split_batches(batches, batch_bytes)), schema
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    bound: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed DataFrame with a lookup table that has few rows per key.

    A small lookup is broadcast to avoid shuffling ``df``. Otherwise rows with hot keys are spread across all
    tasks. The lookup is materialized first to measure its size, unless ``bound``, a materialized table with at
    least as many rows as the lookup, is already small enough to broadcast.
    """
    if bound is not None and is_broadcastable(bound):
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return skew_aware_join(df, materialize(lookup), join_keys, how)


def annotate_texts(
    df: DataFrame, annotations_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join full texts with sparse annotations. Texts without an annotation are rarely shuffled."""
    return sparse_left_join(df, materialize(annotations_df), join_keys)


def prefix_scan(
    df: DataFrame,
    key_col: str,
    bucket_col: str,
    order_cols: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``, the running sum or maximum over the preceding rows with the same key.

    The first row gets 0 for sums and null for maxima. Rows are ordered by ``bucket_col``, then ``order_cols``. The scan
    runs within each bucket and across bucket totals, so no window partition has to hold all rows of a key.
    """
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    across_buckets = (
        Window.partitionBy(key_col)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_bucket = (
        Window.partitionBy(key_col, bucket_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_totals = df.groupBy(key_col, bucket_col).agg(
        *(agg(name).alias(name) for name, agg in agg_funcs.items())
    )
    prefix_cols = (
        agg(name).over(across_buckets).alias(f"{name}_before")
        for name, agg in agg_funcs.items()
    )
    running_cols = {
        name: F.zeroifnull(f"{name}_before")
        + F.zeroifnull(F.sum(name).over(within_bucket))
        for name in sums
    }
    running_cols |= {
        name: F.greatest(f"{name}_before", F.max(name).over(within_bucket))
        for name in maxima
    }
    with_prefixes = join_lookup(
        df,
        bucket_totals.select(key_col, bucket_col, *prefix_cols),
        [key_col, bucket_col],
    )
    return with_prefixes.withColumns(
        {f"{name}_before": column for name, column in running_cols.items()}
    )
