"""Parse raw log rows into typed events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerscore.errors import InputError
from ledgerscore.functions import payload
from ledgerscore.functions.literals import aliased_exprs, quoted
from ledgerscore.functions.times import utc_date

# Required log fields and their accepted column names, in order of preference.
LOG_COLUMNS = {
    "wallet": ("walletaddress", "user_wallet", "userWallet", "from"),
    "time": ("timestamp_ms", "timestamp"),
    "action": ("action_name", "action"),
    "payload": ("action_data", "actionData"),
}

EVENT_COLUMNS = (
    "tx_id",
    "walletaddress",
    "event_time",
    "event_date",
    "action_name",
    "amount",
    "token",
    "ingested_at",
)


def resolve_log_columns(log: DataFrame) -> dict[str, str]:
    """Map each field in ``LOG_COLUMNS`` to a source column. The mapping applies to the whole table."""
    available = set(log.columns)
    matches = {
        field: [name for name in names if name in available]
        for field, names in LOG_COLUMNS.items()
    }
    missing = [
        f"no {field} column ({' or '.join(LOG_COLUMNS[field])})"
        for field in matches
        if not matches[field]
    ]
    if missing:
        raise InputError(f"the transaction log has {' and '.join(missing)}")
    return {field: names[0] for field, names in matches.items()}


def clean_events(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse a batch or streaming log into typed events, without dropping rows or modifying string values.

    Returns ``EVENT_COLUMNS``, the passthrough columns in ``keep`` and ``has_amount``, which is false when
    a missing or unparseable amount defaulted to 0. ``tx_id`` and ``ingested_at`` are null if the log lacks
    them. Only payloads with a nonstandard layout use the JSON parser, which would otherwise dominate scan time.
    """
    source_columns = resolve_log_columns(log)
    is_string_payload = isinstance(
        log.schema[source_columns["payload"]].dataType, StringType
    )
    source_exprs = {
        "tx_id": "tx_id" if "tx_id" in log.columns else "bigint(NULL)",
        "walletaddress": quoted(source_columns["wallet"]),
        "event_time": f"timestamp_millis({quoted(source_columns['time'])})",
        "action_name": source_columns["action"],
        "payload_text": (
            source_columns["payload"]
            if is_string_payload
            else f"to_json({source_columns['payload']})"
        ),
        "ingested_at": (
            "ingested_at" if "ingested_at" in log.columns else "timestamp(NULL)"
        ),
    }
    # Order matters: expressions can reference earlier entries as lateral column aliases.
    derived_exprs = {
        "event_date": utc_date("event_time"),
        "is_plain": payload.has_plain_layout("payload_text"),
        "sealed": f"IF(is_plain, NULL, {payload.parse_json_with_checksum('payload_text')})",
        "parsed": payload.extract_verified_value("sealed", "payload_text"),
        "stated_amount": f"IF(is_plain, {payload.extract_plain_amount('payload_text')}, {payload.extract_amount('parsed')})",
        "token": f"IF(is_plain, {payload.extract_plain_token('payload_text')}, {payload.extract_token('parsed')})",
        "amount": "coalesce(stated_amount, 0D)",
        "has_amount": "stated_amount IS NOT NULL",
    }
    return (
        log.selectExpr(*aliased_exprs(source_exprs), *keep)
        .selectExpr("*", *aliased_exprs(derived_exprs))
        .selectExpr(*EVENT_COLUMNS, "has_amount", *keep)
    )


def reinterpret_times_as_seconds(events: DataFrame) -> DataFrame:
    """Correct event times and dates for a source whose timestamps are all epoch seconds rather than milliseconds."""
    corrected = events.withColumn(
        "event_time", F.expr("timestamp_seconds(unix_millis(event_time))")
    )
    return corrected.withColumn("event_date", F.expr(utc_date("event_time")))


def filter_events_with_wallet_and_time(events: DataFrame) -> DataFrame:
    """Drop events with a null wallet address or event time."""
    return events.filter("walletaddress IS NOT NULL AND event_time IS NOT NULL")
