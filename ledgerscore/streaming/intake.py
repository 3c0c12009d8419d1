"""Streaming ingestion and deduplication of files and transaction log rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerscore.functions.literals import aliased_columns
from ledgerscore.operators.files import parse_files_with_rejections
from ledgerscore.operators.quality import CONTENT_COLUMNS
from ledgerscore.sources.versioned import Table
from ledgerscore.streaming.base import StreamJob, for_each_batch
from ledgerscore.vocabulary import WALLET


class FileIngestion(StreamJob):
    """Ingests JSON files, deduplicating by content regardless of file name.

    Files are compared by SHA-256 digest, tracked in Spark's state store. Invalid files are quarantined
    and never fail the stream. Records, quarantine and arrivals are partitions of one table, which each batch
    appends to in a single write, without reading it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = Table(spark, f"{folder}/landed", partition_by="part")

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        files = stream.selectExpr(
            "*", "coalesce(sha2(json_text, 256), '') AS text_digest"
        )
        passthrough_exprs = [
            "text_digest",
            "IF(status = 'ok', NULL, json_text) AS json_text",
        ]
        parsed = parse_files_with_rejections(
            files.dropDuplicates(["text_digest"]), passthrough_exprs
        )
        parsed = parsed.selectExpr(
            "*", "IF(rejection IS NULL, 'records', 'quarantine') AS part"
        )
        arrivals = files.selectExpr("* EXCEPT (json_text)", "'arrivals' AS part")
        return {
            "texts": for_each_batch(
                parsed.unionByName(arrivals, allowMissingColumns=True),
                self.table.append,
            )
        }

    def records(self) -> DataFrame:
        """Return the ingested records, each with its file's digest and the ID of one file with that content."""
        return self.table.read(["records"]).drop(
            "part", "rejection", "json_text", "file_name", "received_at"
        )

    def quarantine(self) -> DataFrame:
        """Return every rejected file with its status, missing fields and raw text."""
        rejections = self.table.read(["quarantine"])
        rejections = rejections.select(
            "text_digest", "rejection.status", "rejection.missing_fields", "json_text"
        )
        return self._arrivals().join(rejections, "text_digest").drop("text_digest")

    def _arrivals(self) -> DataFrame:
        return self.table.read(["arrivals"]).select(
            "file_id", "file_name", "received_at", "text_digest"
        )

    def result(self) -> DataFrame:
        """Return the first file ID, copy count and record summary for each distinct ingested JSON document."""
        arrival_aggs = aliased_columns(first_file_id="min(file_id)", copies="count(*)")
        record_aggs = aliased_columns(
            landed_records="count(*)",
            wallets=f"count(DISTINCT {WALLET})",
            latest_time="max(event_time)",
        )
        arrival_stats = self._arrivals().groupBy("text_digest").agg(*arrival_aggs)
        record_stats = self.records().groupBy("text_digest").agg(*record_aggs)
        return arrival_stats.join(record_stats, "text_digest").drop("text_digest")


class TransactionDeduplicator(StreamJob):
    """Deduplicates transactions by ID and content. A correction with different content is a new version.

    There is no watermark, since a redelivery may arrive at any time. The state stores the ID and a SHA-256 digest
    rather than the full content. Duplicates of a row are shuffled to the same task, but only one batch at a time.
    """

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        deduplicated = (
            stream.selectExpr("tx_id", *CONTENT_COLUMNS)
            .selectExpr(
                "*",
                f"unhex(sha2(to_json(struct({', '.join(CONTENT_COLUMNS)})), 256)) AS content_digest",
            )
            .dropDuplicates(["tx_id", "content_digest"])
            .drop("content_digest")
        )
        return {
            "versions": deduplicated.writeStream.format("parquet").option(
                "path", f"{self.folder}/versions"
            )
        }

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/versions")
