"""Pivot events into a wallet-by-action table, using the actions present in the log."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerscore.errors import InputError
from ledgerscore.functions.literals import (
    aliased_exprs,
    array_expr,
    aliased_columns,
    string,
)
from ledgerscore.functions.numbers import finite_or_zero
from ledgerscore.vocabulary import WALLET

_PIVOT_MAX_VALUES_KEY = "spark.sql.pivotMaxValues"
_CELL_TYPE = "STRUCT<action_name: STRING, tx_count: BIGINT, total_amount: DOUBLE>"


def get_distinct_actions(events_df: DataFrame) -> list[str]:
    """Return the sorted distinct actions of events that have a wallet. Raise if they exceed Spark's pivot limit."""
    max_values = int(events_df.sparkSession.conf.get(_PIVOT_MAX_VALUES_KEY))
    rows = (
        _filter_valid_events(events_df)
        .select("action_name")
        .distinct()
        .head(max_values + 1)
    )
    if len(rows) > max_values:
        raise InputError(
            f"the log has over {max_values} different actions; raise {_PIVOT_MAX_VALUES_KEY} to pivot it"
        )
    return sorted(row.action_name for row in rows)


def action_label(action: str) -> str:
    """Return an action's column suffix. Column names are case-insensitive, so anything but ``a-z0-9`` is escaped."""
    return re.sub(r"[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", action)


def pivot_actions(events_df: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Return one row per wallet, with ``sum_<label>`` and ``count_<label>`` for each action (0 if absent)."""
    pivoted_df = (
        _filter_valid_events(events_df)
        .groupBy(WALLET)
        .pivot("action_name", list(actions))
        .agg(*aliased_columns(amount="sum(amount)", rows="count(1)"))
    )
    fill_exprs = {}
    for label in map(action_label, actions):
        fill_exprs[f"sum_{label}"] = finite_or_zero(f"sum_{label}")
        fill_exprs[f"count_{label}"] = f"coalesce(count_{label}, 0L)"
    return pivoted_df.toDF(WALLET, *fill_exprs).selectExpr(
        WALLET, *aliased_exprs(fill_exprs)
    )


def unpivot_actions(pivoted_df: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Unpivot the output of ``pivot_actions`` to one row per wallet and action."""
    structs_expr = array_expr(
        f"CAST(struct({string(action)}, count_{label}, sum_{label}) AS {_CELL_TYPE})"
        for action, label in zip(actions, map(action_label, actions))
    )
    return pivoted_df.selectExpr(
        WALLET, f"inline(CAST({structs_expr} AS ARRAY<{_CELL_TYPE}>))"
    )


def _filter_valid_events(events_df: DataFrame) -> DataFrame:
    return events_df.filter(f"{WALLET} IS NOT NULL AND action_name IS NOT NULL")
