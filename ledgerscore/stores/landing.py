"""Landing zones for JSON transaction files, with tables for valid records and quarantined input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.errors import InputError
from ledgerscore.functions.literals import aliased_columns
from ledgerscore.operators.files import explode_files, validate_files
from ledgerscore.operators.joins import broadcast_if_small, skew_aware_join
from ledgerscore.operators.lines import parse_lines_with_rejections
from ledgerscore.sources.versioned import Table
from ledgerscore.sources.workspace import materialize


class LandingZone:
    """Ingests JSON array files idempotently, keyed by ``file_id``.

    Each of the two tables is checked for existing files, so resubmitting a file adds no rows,
    and a run interrupted between the two writes is completed by the next run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.records = Table(spark, f"{folder}/records")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def land(self, files: DataFrame) -> None:
        """Append the records of new valid files, and quarantine new invalid files with their status."""
        self.records.append(explode_files(self._unlanded(files)))
        # Any file still missing from the records was rejected, so only those few files are parsed a second time.
        rejected_files = self._unlanded(files)
        if self.quarantine.exists():
            rejected_files = rejected_files.join(
                self.quarantine.read(), "file_id", "left_anti"
            )
        quarantine_rows = validate_files(rejected_files).selectExpr(
            "file_id", "file_name", "status", "missing_fields", "json_text"
        )
        self.quarantine.append(quarantine_rows)

    def _unlanded(self, files: DataFrame) -> DataFrame:
        if not self.records.exists():
            return files
        # Filter the existing records to these file IDs first, to avoid shuffling the full table for a small batch.
        incoming_ids = broadcast_if_small(files.select("file_id").distinct())
        ingested_files = (
            self.records.read()
            .filter("record_index = 0")
            .join(incoming_ids, "file_id", "left_semi")
        )
        return files.join(ingested_files, "file_id", "left_anti")


class JsonLinesLandingZone:
    """Ingests JSON Lines files idempotently.

    ``records``, ``quarantine`` and the ``files`` manifest are partitions of one table, so a run appends to
    all three atomically.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(spark, folder, partition_by="part")

    def land(self, lines: DataFrame) -> None:
        """Append the lines of new files. Raise ``InputError`` if a previously ingested file has changed."""
        checksum_expr = (
            "concat(count(*), '_', sum(CAST(xxhash64(line_text) AS DECIMAL(19))))"
        )
        files = materialize(
            lines.groupBy("file_id", "file_name").agg(
                *aliased_columns(checksum=checksum_expr)
            )
        )
        if self.table.exists():
            files = materialize(
                files.join(
                    self.files().selectExpr("file_id", "checksum AS landed"),
                    "file_id",
                    "left",
                )
            )
            if changed_file := files.filter("landed <> checksum").first():
                raise InputError(
                    f"the file {changed_file.file_name} changed after it was landed; add lines in a new file"
                )
            files = files.filter("landed IS NULL").drop("landed")
            lines = skew_aware_join(lines, files.select("file_id"), ["file_id"])
        parsed_lines = parse_lines_with_rejections(lines).selectExpr(
            "*", "IF(status = 'ok', 'records', 'quarantine') AS part"
        )
        self.table.append(
            parsed_lines.unionByName(
                files.selectExpr("*", "'files' AS part"), allowMissingColumns=True
            )
        )

    def files(self) -> DataFrame:
        """Return the ID, name and checksum of every ingested file."""
        return self.table.read(["files"]).select("file_id", "file_name", "checksum")

    def lines(self) -> DataFrame:
        """Return both the valid records and the quarantined lines."""
        return self.table.read(["records", "quarantine"]).drop(
            "part", "file_name", "checksum"
        )

    def records(self) -> DataFrame:
        """Return the valid records as events ready for scoring."""
        return self.table.read(["records"]).drop(
            "part", "file_name", "checksum", "status", "rejected_text"
        )

    def quarantine(self) -> DataFrame:
        """Return the file ID, status and text of every rejected line."""
        return self.table.read(["quarantine"]).select(
            "file_id", "status", "rejected_text"
        )
