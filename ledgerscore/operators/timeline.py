"""As-of lookups and joins for per-key histories that are too large for a single Spark task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from ledgerscore.functions.literals import aliased_exprs, array_expr, aliased_columns
from ledgerscore.functions.times import HOUR_MS, period_number
from ledgerscore.functions.windows import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, over

# Takes an OVER clause (or "" for a plain aggregate) and returns the merge expression for each state column.
MergeFunction = Callable[[str], Mapping[str, str]]

_SLICES_PER_PARTITION, _SAMPLE_PER_SLICE = 4, 30


def get_state_as_of(
    changes: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    time_col: str,
    merge: MergeFunction,
) -> DataFrame:
    """Return the merged state as of each distinct non-null key and timestamp in ``probes``.

    ``changes`` holds the state columns, with one row per key and timestamp. A change at the probe timestamp
    is included, and the state is null before the first change. ``merge`` must be associative.

    Each key's history is bucketed by hour. One window runs over the hourly aggregates to compute each hour's
    opening state, and a second runs within each hour. Both are bounded even for skewed keys: the first has
    at most one row per hour, and the second at most one change and one probe per timestamp.
    """
    not_null_condition = " AND ".join(
        f"{column} IS NOT NULL" for column in (*keys, time_col)
    )
    distinct_probes = (
        probes.filter(not_null_condition)
        .selectExpr(*keys, time_col, "true AS _is_probe")
        .distinct()
    )
    combined = changes.unionByName(
        distinct_probes, allowMissingColumns=True
    ).selectExpr("*", f"{period_number(f'unix_millis({time_col})', HOUR_MS)} AS _hour")
    opening_states = (
        combined.groupBy(*keys, "_hour")
        .agg(*aliased_columns(_has_probe="any(_is_probe)", **merge("")))
        .selectExpr(
            *keys,
            "_hour",
            "_has_probe",
            *aliased_exprs(merge(over(keys, "_hour", PRECEDING_ROWS_FRAME))),
        )
        .filter("_has_probe")
    )
    return (
        combined.unionByName(opening_states, allowMissingColumns=True)
        .selectExpr(
            *keys,
            time_col,
            "_is_probe",
            *aliased_exprs(merge(over([*keys, "_hour"], f"{time_col} NULLS FIRST"))),
        )
        .filter("_is_probe")
        .drop("_is_probe")
    )


def join_as_of(
    left_df: DataFrame, changes: DataFrame, join_key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the latest change for each row's key at or before its timestamp, or null if none.

    ``changes`` has one row per key and timestamp. ``get_state_as_of`` suits a small number of probes, whereas
    this function joins a full event log in a single shuffle. Rows are range-partitioned into time slices with
    similar row counts, and the change in effect at the start of each slice is carried forward into it. Slices
    that remain skewed because many rows share a timestamp are salted (``_lane``), with their changes
    replicated for every salt value.
    """
    boundaries, salt_counts = _plan_time_slices(
        left_df.select(time_col).unionByName(changes.select(time_col)), time_col
    )
    bucketizer = Bucketizer(
        splits=[-np.inf, *boundaries, np.inf], inputCol="_millis", outputCol="_slice"
    )
    salt_count_expr = f"{array_expr(map(str, salt_counts))}[_slice]"

    def assign_slices(df: DataFrame) -> DataFrame:
        bucketed_df = bucketizer.transform(
            df.selectExpr("*", _epoch_millis_expr(time_col))
        )
        return bucketed_df.selectExpr(*df.columns, "int(_slice) AS _slice")

    sliced_changes = assign_slices(changes.select(join_key, time_col, value_col))
    carried_forward = (
        sliced_changes.groupBy(join_key, "_slice")
        .agg(
            *aliased_columns(
                **{
                    time_col: f"max({time_col})",
                    value_col: f"max_by({value_col}, {time_col})",
                }
            )
        )
        .selectExpr(
            "*",
            f"lead(_slice, 1, {len(boundaries)}) {over([join_key], '_slice')} AS _until",
        )
        .filter("_slice < _until")
        .selectExpr(
            join_key,
            time_col,
            value_col,
            "explode(sequence(_slice + 1, _until)) AS _slice",
        )
    )
    salted_changes = sliced_changes.unionByName(carried_forward).selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _lane"
    )
    cumulative_window = over(
        ["_slice", join_key, "_lane"],
        f"{time_col}, _is_row NULLS FIRST",
        CUMULATIVE_FRAME,
    )
    return (
        assign_slices(left_df)
        .selectExpr(
            "*", f"spark_partition_id() % {salt_count_expr} AS _lane", "true AS _is_row"
        )
        .unionByName(salted_changes, allowMissingColumns=True)
        .selectExpr(
            *left_df.columns,
            "_is_row",
            f"last({value_col}, true) {cumulative_window} AS {value_col}",
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def _plan_time_slices(
    timestamps: DataFrame, time_col: str
) -> tuple[list[float], list[int]]:
    """Estimate slice boundaries (epoch milliseconds) and each slice's salt count from a bounded-size sample."""
    num_slices = _SLICES_PER_PARTITION * int(
        timestamps.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    millis_df = timestamps.selectExpr(_epoch_millis_expr(time_col))
    fraction = min(1.0, num_slices * _SAMPLE_PER_SLICE / max(millis_df.count(), 1))
    sample = np.sort(millis_df.sample(fraction, seed=0).toArrow()["_millis"].to_numpy())
    boundaries = np.union1d(sample[::_SAMPLE_PER_SLICE], [0.0])
    slice_sizes = np.bincount(
        np.searchsorted(boundaries, sample, side="right"), minlength=len(boundaries) + 1
    )
    return boundaries.tolist(), np.maximum(slice_sizes // _SAMPLE_PER_SLICE, 1).tolist()


def _epoch_millis_expr(time_col: str) -> str:
    """Build the SQL expression that converts a timestamp to epoch milliseconds for bucketing. Nulls sort first."""
    return f"coalesce(double(unix_millis({time_col})), -1e18D) AS _millis"
