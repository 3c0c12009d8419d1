"""Streaming sessionization of wallet activity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerscore.functions.flows import is_action
from ledgerscore.functions.literals import aliased_columns
from ledgerscore.functions.times import DAY_MS, MINUTE_MS, period_number
from ledgerscore.functions.windows import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, over
from ledgerscore.operators.cleaning import filter_events_with_wallet_and_time
from ledgerscore.sources.versioned import TOMBSTONE_COLUMN, KeyedTable
from ledgerscore.streaming.base import StreamJob, cached, for_each_batch
from ledgerscore.vocabulary import WALLET

_WEEK_MS = 7 * DAY_MS

# Partition value for sessions longer than a day.
_LONG = "long"


class WalletSessions(StreamJob):
    """Maintains a table of sessions: sequences of a wallet's events with no gap longer than ``gap_minutes``.

    Arbitrarily late events are accepted and can merge two stored sessions. Spark's session window would
    either need a watermark that drops such events or rewrite all sessions after every batch.

    Events are pre-aggregated into time buckets as long as the gap, so a bucket never contains a session boundary.
    A wallet's window partition therefore has at most one bucket and one stored session per gap-length interval.

    Sessions are partitioned by start week, with a separate partition for the few long ones, so a batch reads only
    the partitions that its events can affect.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, folder)
        self.gap_ms = gap_minutes * MINUTE_MS
        self.sessions = KeyedTable(
            spark, f"{folder}/sessions", [WALLET, "session_start"], partition_by="week"
        )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        events = filter_events_with_wallet_and_time(stream).selectExpr(
            WALLET, "event_time", "action_name"
        )
        return {"sessions": for_each_batch(events, self.apply)}

    def result(self) -> DataFrame:
        return self.sessions.read().drop("week")

    def apply(self, events: DataFrame, batch: str) -> None:
        intervals = (
            events.groupBy(
                WALLET,
                *aliased_columns(
                    slot=period_number("unix_millis(event_time)", self.gap_ms)
                ),
            )
            .agg(
                *aliased_columns(
                    session_start="min(event_time)",
                    session_end="max(event_time)",
                    tx_count="count(*)",
                    redeems=f"count_if({is_action(['redeemunderlying'])})",
                )
            )
            .selectExpr("* EXCEPT (slot)", "true AS is_new")
        )
        start_ms = "unix_millis(session_start)"
        week_expr = f"IF(unix_millis(session_end) - {start_ms} > {DAY_MS}, '{_LONG}', string({period_number(start_ms, _WEEK_MS)}))"
        with cached(intervals):
            all_intervals = (
                intervals.unionByName(self.stored_near(intervals))
                if self.sessions.exists()
                else intervals
            )
            self.sessions.upsert(
                self._changes(all_intervals).selectExpr("*", f"{week_expr} AS week"),
                batch,
            )

    def stored_near(self, intervals: DataFrame) -> DataFrame:
        """Read these wallets' stored sessions from partitions that may contain one within the gap of an interval."""
        first_week = period_number(
            f"unix_millis(session_start) - {self.gap_ms + DAY_MS}", _WEEK_MS
        )
        last_week = period_number(f"unix_millis(session_end) + {self.gap_ms}", _WEEK_MS)
        weeks = [
            week
            for (week,) in intervals.selectExpr(
                f"explode(sequence({first_week}, {last_week}))"
            )
            .distinct()
            .collect()
        ]
        stored_sessions = self.sessions.read([*weeks, _LONG]).join(
            intervals, WALLET, "left_semi"
        )
        return stored_sessions.selectExpr("* EXCEPT (week)", "false AS is_new")

    def _changes(self, intervals: DataFrame) -> DataFrame:
        """Return each session with new events, plus a tombstone for every stored session merged into it."""
        order_by = "session_start, is_new"
        gap_expr = f"unix_millis(session_start) - unix_millis(max(session_end) {over([WALLET], order_by, PRECEDING_ROWS_FRAME)})"
        session_window = over([WALLET, "session_number"])
        return (
            intervals.selectExpr(
                "*", f"coalesce({gap_expr} > {self.gap_ms}, true) AS opens"
            )
            .selectExpr(
                "*",
                f"count_if(opens) {over([WALLET], order_by, CUMULATIVE_FRAME)} AS session_number",
            )
            .selectExpr(
                WALLET,
                "session_start",
                f"max(session_end) {session_window} AS session_end",
                f"sum(tx_count) {session_window} AS tx_count",
                f"sum(redeems) {session_window} AS redeems",
                f"NOT opens AS {TOMBSTONE_COLUMN}",
                f"any(is_new) {session_window} AND (opens OR NOT is_new) AS is_change",
            )
            .filter("is_change")
            .drop("is_change")
        )
