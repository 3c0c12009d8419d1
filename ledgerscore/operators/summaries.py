"""Mergeable event summaries from which all wallet features are derived.

A *summary* is one row of counts, sums, min/max values and second moments. Summaries of disjoint event sets
merge exactly and in any order, either as an aggregate or over a window frame. This lets batch scoring,
stored state, streaming and historical snapshots share the same feature definitions.

Distinct day and token counts are not additive, so each wallet is first aggregated into *facts*: one row
per token, plus one row per 64-day block holding that block's measures and a bitmap of active days. Rows
are fixed-width and every step does a partial aggregation before the shuffle, so a skewed wallet (say, a
third of the event log, or millions of tokens) needs no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerscore.functions.literals import aliased_columns
from ledgerscore.functions.times import epoch_day
from ledgerscore.vocabulary import ACTIONS, WALLET

# Actions for which the standard deviation of the amount is also computed.
VARIANCE_ACTIONS = ("deposit", "borrow", "repay")

FACT_KEYS = ("day_block", "token")

_ACTION_CODES = {action: code for code, action in enumerate(ACTIONS, start=1)}
_OTHER_ACTION, _NO_ACTION = 0, -1


def aggregate_event_facts(
    events: DataFrame, keys: Sequence[str] = (WALLET,)
) -> DataFrame:
    """Aggregate events into facts per key. Null amounts are treated as 0 and counted in ``unvalued_rows``."""
    stack_expr = """stack(2,
        shiftright(day, 6), NULL, shiftleft(1L, day & 63), event_ms, action_code, amount,
        NULL, token, NULL, NULL, NULL, NULL
    ) AS (day_block, token, day_bit, event_ms, action_code, amount)"""
    return (
        _encode_events(events, keys)
        .selectExpr(*keys, stack_expr)
        .groupBy(*keys, *FACT_KEYS)
        .agg(*aliased_columns(day_bits="bit_or(day_bit)", **_measure_exprs()))
    )


def merge_facts(
    facts: DataFrame, keys: Sequence[str] = (WALLET,), **aggregates: str
) -> DataFrame:
    """Merge facts from multiple batches. Equivalent to aggregating all their events in a single batch."""
    return facts.groupBy(*keys, *FACT_KEYS).agg(
        *aliased_columns(
            day_bits="bit_or(day_bits)", **_merge_measure_exprs(), **aggregates
        )
    )


def summarize_facts(
    facts: DataFrame, keys: Sequence[str] = (WALLET,), **aggregates: str
) -> DataFrame:
    """Roll up already merged facts into one summary per key, including any additional ``aggregates``."""
    distinct_counts = {
        "day_count": "sum(bit_count(day_bits))",
        "token_count": "count(token)",
    }
    return facts.groupBy(*keys).agg(
        *aliased_columns(**distinct_counts, **_merge_measure_exprs(), **aggregates)
    )


def aggregate_running_summaries(events: DataFrame) -> DataFrame:
    """Summarize each wallet in a single aggregation, so a streaming query can keep it in the state store.

    A wallet's state grows by eight bytes per distinct day and token, regardless of its event count.
    """
    distinct_counts = {
        "day_count": "bigint(size(collect_set(day)))",
        "token_count": "bigint(size(collect_set(nvl2(token, xxhash64(token), NULL))))",
    }
    return (
        _encode_events(events, [WALLET])
        .groupBy(WALLET)
        .agg(*aliased_columns(**distinct_counts, **_measure_exprs()))
    )


def compute_summary_increments(events: DataFrame, step_col: str) -> DataFrame:
    """Compute each wallet's summary increment for every value of the ordering column ``step_col``.

    Each day and token is counted at the first step in which it appears, so merging a wallet's increments
    up to a given step yields the summary of its events up to that step.
    """
    stack_expr = f"""stack(3,
        {step_col}, NULL, NULL, event_ms, action_code, amount,
        NULL, day, NULL, NULL, NULL, NULL,
        NULL, NULL, token, NULL, NULL, NULL
    ) AS (own_step, day, token, event_ms, action_code, amount)"""
    measures = _measure_exprs()
    facts = (
        _encode_events(events, [WALLET, step_col])
        .selectExpr(WALLET, step_col, stack_expr)
        .groupBy(WALLET, "own_step", "day", "token")
        .agg(*aliased_columns(**{step_col: f"min({step_col})"}, **measures))
    )
    step_measures = {
        name: f"max(IF(own_step IS NULL, NULL, {name}))" for name in measures
    }
    return facts.groupBy(WALLET, step_col).agg(
        *aliased_columns(
            day_count="count(day)", token_count="count(token)", **step_measures
        )
    )


def merged_summary(over: str = "") -> dict[str, str]:
    """Build SQL expressions that merge increments: aggregates by default, or window functions given an OVER clause."""
    return {
        "day_count": f"sum(day_count) {over}",
        "token_count": f"sum(token_count) {over}",
        **_merge_measure_exprs(over),
    }


def _encode_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN action_name = '{action}' THEN {code}"
        for action, code in _ACTION_CODES.items()
    )
    return events.selectExpr(
        *keys,
        "token",
        "amount",
        "unix_millis(event_time) AS event_ms",
        f"{epoch_day('event_time')} AS day",
        f"CASE WHEN action_name IS NULL THEN {_NO_ACTION} {when_clauses} ELSE {_OTHER_ACTION} END AS action_code",
    )


def _measure_exprs() -> dict[str, str]:
    measures = {
        "row_count": "count(action_code)",
        "action_rows": f"count_if(action_code <> {_NO_ACTION})",
        "unvalued_rows": "count(action_code) - count(amount)",
        "timed_rows": "count(event_ms)",
        "first_ms": "min(event_ms)",
        "last_ms": "max(event_ms)",
        "amount_sum": "sum(amount)",
    }
    for action, code in _ACTION_CODES.items():
        amount = f"IF(action_code = {code}, coalesce(amount, 0D), NULL)"
        measures[f"{action}_rows"] = f"count({amount})"
        measures[f"{action}_sum"] = f"sum({amount})"
        if action in VARIANCE_ACTIONS:
            # Force zero variance for identical amounts; at 1e24, rounding error alone gives a deviation of 1e8.
            all_equal = f"min({amount}) = max({amount})"
            measures[f"{action}_mean"] = (
                f"IF({all_equal}, max({amount}), try_divide(sum({amount}), count({amount})))"
            )
            measures[f"{action}_scatter"] = (
                f"IF({all_equal}, 0D, var_pop({amount}) * count({amount}))"
            )
    return measures


def _merge_measure_exprs(over: str = "") -> dict[str, str]:
    merge_exprs = {name: f"sum({name}) {over}" for name in _measure_exprs()}
    merge_exprs.update(first_ms=f"min(first_ms) {over}", last_ms=f"max(last_ms) {over}")
    for action in VARIANCE_ACTIONS:
        merge_exprs.update(_merge_moment_exprs(action, over))
    return merge_exprs


def _merge_moment_exprs(action: str, over: str) -> Mapping[str, str]:
    """Build SQL expressions that pool partial means and scatters (sums of squared deviations) in one pass.

    For k groups with sizes n, means m and pooled mean M, the between-group scatter is sum(n * (m - M)^2),
    which equals k * (cov(n * m, m) - M * cov(n, m)). Spark computes covariances from differences, so this
    form avoids the catastrophic cancellation in sum(n * m^2) - sum(n) * M^2.
    """
    count_col, sum_col, mean_col, scatter_col = (
        f"{action}_{suffix}" for suffix in ("rows", "sum", "mean", "scatter")
    )
    all_equal = f"min({mean_col}) {over} = max({mean_col}) {over}"
    pooled_mean = f"try_divide(sum({sum_col}) {over}, sum({count_col}) {over})"
    between_group_scatter = (
        f"count({mean_col}) {over} * "
        f"(covar_pop({sum_col}, {mean_col}) {over} - {pooled_mean} * covar_pop({count_col}, {mean_col}) {over})"
    )
    return {
        mean_col: f"IF({all_equal}, max({mean_col}) {over}, {pooled_mean})",
        scatter_col: f"sum({scatter_col}) {over} + IF({all_equal}, 0D, greatest({between_group_scatter}, 0D))",
    }
