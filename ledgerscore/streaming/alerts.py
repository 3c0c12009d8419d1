"""Streaming liquidation alerts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerscore.functions.flows import is_action
from ledgerscore.functions.literals import aliased_columns
from ledgerscore.functions.times import HOUR_MS, period_number
from ledgerscore.operators.cleaning import filter_events_with_wallet_and_time
from ledgerscore.operators.timeline import get_state_as_of
from ledgerscore.sources.versioned import KeyedTable, Table
from ledgerscore.sources.workspace import materialize, scratch_scope
from ledgerscore.streaming.base import StreamJob, cached, for_each_batch
from ledgerscore.vocabulary import WALLET

_EVENT_KEY_COLUMNS = ("tx_id", WALLET, "event_time", "action_name")


class LiquidationAlerts(StreamJob):
    """Maintains one alert per liquidation, with the wallet's borrow and repay activity in the look-back window.

    Borrows, repays and liquidations are appended to a table partitioned by ``period``, a time bucket as long as
    the look-back window. A new event can affect only its own wallet's alerts in its period and the next, so only
    those are recomputed, and a batch reads only its own and adjacent partitions. Within them, it aggregates only
    the events that share a wallet with an affected alert and fall in that alert's period or the previous one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, look_back_hours: int = 168
    ) -> None:
        super().__init__(spark, folder)
        self.look_back_ms = look_back_hours * HOUR_MS
        self.events = Table(spark, f"{folder}/events", partition_by="period")
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", ["tx_id", WALLET, "event_time"]
        )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        events = filter_events_with_wallet_and_time(stream).filter(
            is_action(["borrow", "repay", "liquidationcall"])
        )
        period_expr = (
            f"{period_number('unix_millis(event_time)', self.look_back_ms)} AS period"
        )
        return {
            "alerts": for_each_batch(
                events.selectExpr(*_EVENT_KEY_COLUMNS, period_expr), self.apply
            )
        }

    def result(self) -> DataFrame:
        return self.alerts.read()

    def apply(self, events: DataFrame, batch: str) -> None:
        # Look up stored events before the append, so that this batch is not read back from the table.
        with cached(events.distinct()) as new_events, cached(
            self.stored_near(new_events)
        ) as stored_events:
            self.events.append(new_events.hint("rebalance", "period"), batch)
            self._update_alerts(
                new_events.selectExpr("*", "true AS is_affected").unionByName(
                    stored_events
                ),
                batch,
            )

    def stored_near(self, events: DataFrame) -> DataFrame:
        """Return stored events for the same wallets in the same and adjacent periods. May contain duplicates.

        ``is_affected`` flags the periods whose alerts the given events can change: their own and the next.
        """
        if not self.events.exists():
            return events.limit(0).selectExpr("*", "false AS is_affected")
        lookup_keys = _explode_wallet_periods(events, ahead=1).selectExpr(
            WALLET, "period", "step >= 0 AS is_affected"
        )
        periods = [
            period for (period,) in lookup_keys.select("period").distinct().collect()
        ]
        return self.events.read(periods).join(lookup_keys, [WALLET, "period"])

    def _update_alerts(self, nearby: DataFrame, batch: str) -> None:
        """Recompute the affected alerts from the deduplicated borrows and repays in their look-back periods."""
        # Materialize both inputs, as each is used several times. Spark reuses shuffles over a table, but not a cache.
        with scratch_scope(self.spark):
            liquidations = materialize(
                nearby.filter(
                    f"is_affected AND {is_action(['liquidationcall'])}"
                ).distinct()
            )
            look_back_periods = _explode_wallet_periods(liquidations, ahead=0).drop(
                "step"
            )
            loan_events = nearby.filter(is_action(["borrow", "repay"])).drop(
                "is_affected"
            )
            look_back_events = materialize(
                loan_events.join(look_back_periods, [WALLET, "period"]).distinct()
            )
            self.alerts.upsert(
                borrowing_before(liquidations, look_back_events, self.look_back_ms),
                batch,
            )


def _explode_wallet_periods(events: DataFrame, ahead: int) -> DataFrame:
    """Expand each event into (wallet, period) pairs, from the previous period to ``ahead`` periods after its own.

    Pairs are deduplicated, keeping the largest ``step`` (the offset from the source event's period).
    """
    offsets = events.selectExpr(
        WALLET, "period", f"explode(sequence(-1, {ahead})) AS step"
    )
    return offsets.groupBy(WALLET, *aliased_columns(period="period + step")).agg(
        *aliased_columns(step="max(step)")
    )


def borrowing_before(
    liquidations: DataFrame, events: DataFrame, look_back_ms: int
) -> DataFrame:
    """Return each liquidation with its wallet's borrow and repay activity in the look-back window, bounds inclusive.

    Each count is the difference of two cumulative counts, which avoids a range join of liquidations to events.
    """

    def cumulative_exprs(window: str) -> dict[str, str]:
        return {
            "borrows": f"sum(borrows) {window}",
            "repays": f"sum(repays) {window}",
            "last_borrow": f"max(last_borrow) {window}",
        }

    activity = events.groupBy(WALLET, *aliased_columns(moment="event_time")).agg(
        *aliased_columns(
            borrows="count_if(action_name = 'borrow')",
            repays="count_if(action_name = 'repay')",
            last_borrow="max(IF(action_name = 'borrow', event_time, NULL))",
        )
    )
    exclusive_start = (
        f"timestamp_micros(unix_micros(event_time) - {look_back_ms * 1000 + 1}L)"
    )
    bounds = liquidations.selectExpr(
        "tx_id",
        WALLET,
        "event_time",
        f"stack(2, event_time, 1L, {exclusive_start}, -1L) AS (moment, sign)",
    )
    return (
        bounds.join(
            get_state_as_of(activity, bounds, [WALLET], "moment", cumulative_exprs),
            [WALLET, "moment"],
        )
        .groupBy("tx_id", WALLET, "event_time")
        .agg(
            *aliased_columns(
                borrows_before="coalesce(sum(sign * borrows), 0L)",
                repays_before="coalesce(sum(sign * repays), 0L)",
                last_borrow_time=f"max(IF(last_borrow > {exclusive_start}, last_borrow, NULL))",
            )
        )
    )
