"""Ranking operators that avoid shuffling an entire group or table into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.sources.tables import create_local_df
from ledgerscore.sources.workspace import materialize

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_column: str = "group_rank",
) -> DataFrame:
    """Return the first ``limit`` rows per group by the SQL ordering ``order_by``, numbered from 1 in ``rank_column``.

    Spark pushes a small limit down to each map task before the shuffle, so a skewed group shuffles only a
    few rows per task. Above the threshold for that optimisation, a partial top-N over each map task's rows
    has the same effect.
    """

    def rank_and_limit(input_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"
        return input_df.selectExpr("*", f"{row_number_expr} AS {rank_column}").filter(
            f"{rank_column} <= {limit}"
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id_df = df.selectExpr("*", "spark_partition_id() AS _task")
        df = rank_and_limit(with_partition_id_df, [*keys, "_task"]).drop(
            "_task", rank_column
        )
    return rank_and_limit(df, keys)


def add_global_row_number(sorted_df: DataFrame, rank_column: str) -> DataFrame:
    """Add a 1-based row number, computed in parallel, to a DataFrame whose last operation is ``orderBy``.

    Each range partition numbers its own rows, offset by the row counts of the preceding partitions. The
    numbered rows are materialised first, because recomputing the sort could change the partition boundaries.
    """
    indexed_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place")
    ).selectExpr(
        "* EXCEPT (_place)",
        f"shiftright(_place, {_POSITION_BITS}) AS _part",
        f"_place & {(1 << _POSITION_BITS) - 1}L AS _position",
    )
    partition_sizes = dict(sorted(indexed_df.groupBy("_part").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    partition_offsets_df = create_local_df(
        sorted_df.sparkSession, offsets, "_part BIGINT, _start BIGINT"
    )
    return indexed_df.join(F.broadcast(partition_offsets_df), "_part").selectExpr(
        *sorted_df.columns, f"_start + _position AS {rank_column}"
    )
