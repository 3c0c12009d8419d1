"""Data quality reporting, payload schema drift profiling and deduplication for the raw log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerscore.functions import payload
from ledgerscore.functions.literals import aliased_columns
from ledgerscore.functions.numbers import is_finite
from ledgerscore.functions.times import (
    is_late_arrival,
    timestamp_literal,
    utc_date,
    utc_month,
)
from ledgerscore.functions.windows import over
from ledgerscore.sources.workspace import materialize

# A transaction's business columns, excluding ingestion metadata.
CONTENT_COLUMNS = ("user_wallet", "timestamp_ms", "action_name", "action_data")

_EARLIEST_PLAUSIBLE_TIME = datetime(2000, 1, 1)


def build_quality_report(events_df: DataFrame) -> DataFrame:
    """Count, per ingestion date, the rows with each data quality issue that scoring silently tolerates."""
    is_implausible_time = f"(event_time < {timestamp_literal(_EARLIEST_PLAUSIBLE_TIME)} OR event_time > ingested_at)"
    issue_conditions = {
        "no_wallet": "walletaddress IS NULL",
        "odd_wallet": r"walletaddress NOT RLIKE r'^0x[0-9a-f]{40}\z'",
        "no_time": "event_time IS NULL",
        "odd_time": is_implausible_time,
        "late": f"NOT {is_implausible_time} AND {is_late_arrival('event_time', 'ingested_at')}",
        "no_action": "action_name IS NULL",
        "bad_amount": f"NOT has_amount OR amount < 0 OR NOT {is_finite('amount')}",
        "no_token": f"token IS NULL OR token = '{payload.UNKNOWN_TOKEN}'",
    }
    daily_counts_df = events_df.groupBy(
        *aliased_columns(arrival_date=utc_date("ingested_at"))
    ).agg(
        *aliased_columns(
            deliveries="count(*)",
            **{
                name: f"count_if({condition})"
                for name, condition in issue_conditions.items()
            },
        )
    )
    # Every row after a transaction's first is a redelivery, so counting first arrivals avoids a ranking window.
    first_arrivals_df = (
        events_df.groupBy("tx_id")
        .agg(*aliased_columns(arrival_date=f"min({utc_date('ingested_at')})"))
        .groupBy("arrival_date")
        .agg(*aliased_columns(first_arrivals="count(*)"))
    )
    return daily_counts_df.join(first_arrivals_df, "arrival_date", "left").selectExpr(
        *daily_counts_df.columns,
        "deliveries - coalesce(first_arrivals, 0L) AS redelivered",
    )


def profile_payload_schemas(log_df: DataFrame) -> DataFrame:
    """Count well-formed payloads by ingestion month, top-level key and JSON value type."""
    payload_map_expr = payload.extract_verified_value(
        "sealed", "action_data", "MAP<STRING, VARIANT>"
    )
    # Count each object once in its month's total: on its first key, or on the null row if the object is empty.
    counts_df = materialize(
        log_df.selectExpr(
            "*", f"{payload.parse_json_with_checksum('action_data')} AS sealed"
        )
        .selectExpr(
            f"{utc_month('ingested_at')} AS arrival_month",
            f"{payload_map_expr} AS members",
        )
        .selectExpr("*", "members IS NOT NULL AS is_object")
        .selectExpr(
            "arrival_month",
            "is_object",
            "posexplode_outer(members) AS (place, payload_key, value)",
        )
        .groupBy(
            "arrival_month",
            "payload_key",
            *aliased_columns(value_type=payload.json_type("value")),
        )
        .agg(
            *aliased_columns(
                payloads="count(*)",
                objects="count_if(is_object AND coalesce(place, 0) = 0)",
            )
        )
    )
    monthly_totals_df = counts_df.groupBy("arrival_month").agg(
        *aliased_columns(month_objects="sum(objects)")
    )
    return (
        counts_df.filter("payload_key IS NOT NULL")
        .join(monthly_totals_df, "arrival_month")
        .selectExpr(
            "arrival_month",
            "payload_key",
            "value_type",
            "payloads",
            "payloads / month_objects AS month_share",
            f"arrival_month = min(arrival_month) {over(['payload_key', 'value_type'])} AS is_new",
        )
    )


def deduplicate_transactions(log_df: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each transaction, along with its first ingestion time."""
    return merge_deliveries(log_df.selectExpr("*", "ingested_at AS first_ingested_at"))


def merge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Merge the output of ``deduplicate_transactions`` across several batches.

    The merge is idempotent: the result does not depend on batch boundaries, batch order or replayed batches.
    """
    latest_expr = f"max(struct(ingested_at, {', '.join(CONTENT_COLUMNS)}))"
    return (
        deliveries.groupBy("tx_id")
        .agg(
            *aliased_columns(
                latest=latest_expr, first_ingested_at="min(first_ingested_at)"
            )
        )
        .selectExpr(
            "tx_id",
            *(f"latest.{name}" for name in (*CONTENT_COLUMNS, "ingested_at")),
            "first_ingested_at",
        )
    )
