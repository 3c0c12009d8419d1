"""Compute historical and point-in-time scores, and measure how they change over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.literals import aliased_exprs, aliased_columns
from ledgerscore.functions.times import HOUR_MS, utc_month
from ledgerscore.functions.windows import CUMULATIVE_FRAME, over
from ledgerscore.model import ScoringModel
from ledgerscore.operators.cleaning import filter_events_with_wallet_and_time
from ledgerscore.operators.features import derive_features, features_per_scope
from ledgerscore.operators.joins import is_broadcastable, salted_join
from ledgerscore.operators.scoring import apply_model
from ledgerscore.operators.summaries import merged_summary, compute_summary_increments
from ledgerscore.operators.timeline import get_state_as_of
from ledgerscore.vocabulary import FEATURES, WALLET


def monthly_features(events: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each wallet's month-end features for every month with events, starting at the wallet's first month.

    Events are aggregated once into monthly increments per wallet, and a cumulative merge over that small result
    produces all snapshots. Recency is measured against the latest event as of the snapshot.
    """
    month = f"{utc_month('event_time')} AS month"
    # One entry per calendar month, so the list stays small at any data volume.
    snapshots = (
        events.filter("event_time IS NOT NULL")
        .selectExpr(month, "unix_millis(event_time) AS event_ms")
        .groupBy(*aliased_columns(snapshot_month="month"))
        .agg(*aliased_columns(as_of_ms="max(event_ms)"))
        .selectExpr("sort_array(collect_list(struct(snapshot_month, as_of_ms)))")
    )
    # Forward-fill each summary from its own month until the wallet's next active month.
    start = "array_position(snapshots.snapshot_month, month)"
    end = "coalesce(array_position(snapshots.snapshot_month, next_active_month), size(snapshots) + 1)"
    summaries = (
        compute_summary_increments(
            filter_events_with_wallet_and_time(events).selectExpr("*", month), "month"
        )
        .selectExpr(
            WALLET,
            "month",
            f"lead(month) {over([WALLET], 'month')} AS next_active_month",
            *aliased_exprs(merged_summary(over([WALLET], "month", CUMULATIVE_FRAME))),
        )
        .withColumn("snapshots", snapshots.scalar())
        .selectExpr(
            "* EXCEPT (snapshots)",
            f"inline(slice(snapshots, {start}, {end} - {start}))",
        )
    )
    return derive_features(summaries, ["snapshot_month", WALLET], columns)


def monthly_scores(events: DataFrame, model: ScoringModel) -> DataFrame:
    """Score each wallet as of the end of each month."""
    keys = ["snapshot_month", WALLET]
    return apply_model(
        monthly_features(events, model.feature_columns), model, keys
    ).selectExpr(
        *keys,
        "total_transactions",
        "last_transaction_recency_days",
        "cluster_id",
        "credit_score",
    )


def cohort_retention(events: DataFrame, model: ScoringModel) -> DataFrame:
    """Compute monthly retention by cohort month and first score.

    For each month from the cohort's first, counts the wallets active in that month and those active in or after
    it. Only a wallet's first month is scored. Counts are aggregated per active month before being expanded across
    the calendar.
    """
    dated_events = events.filter("event_time IS NOT NULL").selectExpr(
        "*", f"{utc_month('event_time')} AS month"
    )
    # One entry per calendar month, so the map stays small at any data volume.
    as_of_times = dated_events.groupBy("month").agg(
        *aliased_columns(as_of_ms="max(unix_millis(event_time))")
    )
    calendar = as_of_times.selectExpr(
        "map_from_entries(collect_list(struct(month, as_of_ms)))"
    ).scalar()
    increments = compute_summary_increments(
        dated_events.filter(f"{WALLET} IS NOT NULL"), "month"
    )
    first_months = increments.selectExpr(
        "*", f"collect_list(month) {over([WALLET])} AS months"
    )
    first_months = first_months.filter("month = array_min(months)").withColumn(
        "as_of_ms", calendar[F.col("month")]
    )
    keys = ["month", "months"]
    cohort_keys = ["cohort_month", "first_score"]
    counts = (
        apply_model(
            derive_features(first_months, keys, model.feature_columns), model, keys
        )
        .selectExpr(
            "month AS cohort_month",
            "credit_score AS first_score",
            "months",
            "explode(months) AS month",
        )
        .groupBy(*cohort_keys, "month")
        .agg(
            *aliased_columns(
                active="count(*)", leaving="count_if(month = array_max(months))"
            )
        )
        .groupBy(*cohort_keys)
        .agg(
            *aliased_columns(
                cohort_wallets="sum(leaving)",
                counts="collect_list(struct(month, active, leaving))",
            )
        )
    )

    def sum_counts_expr(field: str, comparison: str) -> str:
        return f"aggregate(counts, 0L, (sum, one) -> sum + IF(one.month {comparison} activity_month, one.{field}, 0))"

    return (
        counts.withColumn("calendar", F.map_keys(calendar))
        .selectExpr(
            "*",
            "explode(filter(calendar, month -> month >= cohort_month)) AS activity_month",
        )
        .selectExpr(
            *cohort_keys,
            "activity_month",
            "int(months_between(activity_month, cohort_month)) AS months_since",
            "cohort_wallets",
            f"{sum_counts_expr('active', '=')} AS active_wallets",
            f"{sum_counts_expr('leaving', '>=')} AS remaining_wallets",
            "active_wallets / cohort_wallets AS retention",
        )
    )


def score_migration(history: DataFrame) -> DataFrame:
    """Count wallets for each score transition between consecutive snapshots."""
    return (
        history.selectExpr(
            "snapshot_month",
            f"lag(credit_score) {over([WALLET], 'snapshot_month')} AS from_score",
            "credit_score AS to_score",
        )
        .filter("from_score IS NOT NULL")
        .groupBy("snapshot_month", "from_score", "to_score")
        .agg(*aliased_columns(wallets="count(*)"))
        .selectExpr(
            "*",
            f"wallets / sum(wallets) {over(['snapshot_month', 'from_score'])} AS share_of_from",
        )
    )


def population_stability_index(history: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of the score distribution between consecutive snapshots.

    PSI is the sum over scores of (p - q) * ln(p / q), where p and q are the current and previous shares.
    Counts are smoothed by adding 0.5, so the result stays finite when a score appears in only one snapshot.
    All window functions run on counts already aggregated by month and score.
    """
    counts = (
        history.groupBy("snapshot_month", "credit_score")
        .agg(*aliased_columns(wallets="count(*)"))
        .selectExpr("*", "dense_rank() OVER (ORDER BY snapshot_month) AS snapshot")
    )
    stack_expr = """stack(2,
        snapshot, snapshot_month, wallets, 0L,
        snapshot + 1, NULL, 0L, wallets
    ) AS (snapshot, snapshot_month, now, before)"""
    shares = {
        period: f"({period} + 0.5D) / sum({period} + 0.5D) {over(['snapshot'])}"
        for period in ("now", "before")
    }
    return (
        counts.selectExpr("credit_score", stack_expr)
        .groupBy("snapshot", "credit_score")
        .agg(
            *aliased_columns(
                snapshot_month="max(snapshot_month)",
                now="sum(now)",
                before="sum(before)",
            )
        )
        .selectExpr("*", f"{shares['now']} AS p", f"{shares['before']} AS q")
        .groupBy("snapshot")
        .agg(
            *aliased_columns(
                snapshot_month="max(snapshot_month)",
                wallets="sum(now)",
                previous_wallets="sum(before)",
                stability_index="sum((p - q) * ln(p / q))",
            )
        )
        .filter("wallets > 0 AND previous_wallets > 0")
        .drop("snapshot")
    )


def recent_scores(
    events: DataFrame, model: ScoringModel, hours: int = 720
) -> DataFrame:
    """Compare each wallet's lifetime score with its score over the last ``hours`` of the event log."""
    latest_ms = events.selectExpr("max(unix_millis(event_time))").first()[0] or 0
    scopes = {
        "lifetime": "true",
        "recent": f"unix_millis(event_time) > {latest_ms - hours * HOUR_MS}L",
    }
    features = features_per_scope(events, scopes, [*model.feature_columns, "row_count"])
    return (
        apply_model(features, model, ["scope", WALLET, "row_count"])
        .groupBy(WALLET)
        .agg(
            *aliased_columns(
                lifetime_score="max(IF(scope = 'lifetime', credit_score, NULL))",
                recent_rows="max(IF(scope = 'recent', row_count, 0L))",
                recent_score="max(IF(scope = 'recent', credit_score, NULL))",
            )
        )
        .selectExpr("*", "recent_score - lifetime_score AS score_change")
    )


def point_in_time_scores(
    events: DataFrame, requests: DataFrame, model: ScoringModel
) -> DataFrame:
    """Score each request using only its wallet's events ingested at or before ``requested_at``.

    Avoids a range join between requests and events. Both are placed on a per-wallet timeline ordered by
    ingestion time, and each request reads the running summary as of its timestamp.
    """
    request_times = requests.selectExpr(WALLET, "requested_at AS known_at")
    increments = compute_summary_increments(
        _with_known_at(events, request_times), "known_at"
    )
    summaries = (
        get_state_as_of(increments, request_times, [WALLET], "known_at", merged_summary)
        .filter("row_count > 0")
        .selectExpr(
            "*", "known_at AS requested_at", "unix_millis(known_at) AS as_of_ms"
        )
    )
    keys = [WALLET, "requested_at"]
    features = derive_features(summaries, keys, [*model.feature_columns, "row_count"])
    scores = apply_model(features, model, [*keys, "row_count"])
    output_columns = (
        "active_days",
        "last_transaction_recency_days",
        "cluster_id",
        "credit_score",
    )
    return salted_join(
        requests, scores.selectExpr(*keys, "row_count", *output_columns), keys
    ).selectExpr(
        "request_id", WALLET, "coalesce(row_count, 0L) AS known_rows", *output_columns
    )


def _with_known_at(events: DataFrame, request_times: DataFrame) -> DataFrame:
    """Filter to events ingested by the wallet's last request and add ``known_at``, the time each becomes visible.

    Events ingested before a wallet's first request take that request's timestamp, so they are aggregated early.
    """
    bounds = request_times.groupBy(WALLET).agg(
        *aliased_columns(first_request="min(known_at)", last_request="max(known_at)")
    )
    if is_broadcastable(request_times):
        matched_events = events.join(F.broadcast(bounds), WALLET)
    else:
        matched_events = salted_join(events, bounds, [WALLET], "inner")
    return matched_events.filter("ingested_at <= last_request").selectExpr(
        "*", "greatest(ingested_at, first_request) AS known_at"
    )
