"""Streaming aggregation of hourly transaction volume per action."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerscore.functions.literals import aliased_columns
from ledgerscore.functions.times import is_late_arrival, utc_hour
from ledgerscore.operators.assets import normalize_amounts
from ledgerscore.sources.versioned import KeyedTable
from ledgerscore.streaming.base import StreamJob, for_each_batch


class HourlyVolume(StreamJob):
    """Aggregates event count and value per UTC hour and action, and routes late rows to a separate sink.

    A row is late if its ingestion time is more than a day after its event time. This uses the row's own timestamps
    rather than a watermark, so the result is independent of batch order and no late row is lost.
    """

    def __init__(self, spark: SparkSession, folder: str, assets: DataFrame) -> None:
        super().__init__(spark, folder)
        self.assets = assets
        self.hours = KeyedTable(spark, f"{folder}/hours", ["hour_start", "action_name"])

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        is_late = is_late_arrival("event_time", "ingested_at")
        events = normalize_amounts(
            stream.filter("event_time IS NOT NULL AND action_name IS NOT NULL"),
            self.assets,
        )
        hourly_volume = events.groupBy(
            *aliased_columns(hour_start=utc_hour("event_time")), "action_name"
        ).agg(
            *aliased_columns(
                tx_count=f"count_if(NOT {is_late})",
                total_value=f"coalesce(sum(IF({is_late}, NULL, normalized_amount)), 0D)",
                late_rows=f"count_if({is_late})",
            )
        )
        return {
            "hours": for_each_batch(hourly_volume, self.hours.upsert, mode="update"),
            "late_rows": events.filter(is_late)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/late_rows"),
        }

    def result(self) -> DataFrame:
        return self.hours.read()

    def late_rows(self) -> DataFrame:
        """Return the late events excluded from the hourly totals."""
        return self.spark.read.parquet(f"{self.folder}/late_rows")
