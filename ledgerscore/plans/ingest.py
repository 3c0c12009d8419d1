"""Jobs that ingest transactions from files, raw log rows, other protocols and redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.operators import files, protocols, quality
from ledgerscore.operators.cleaning import EVENT_COLUMNS
from ledgerscore.plans.inputs import Inputs
from ledgerscore.sources.json_input import read_lines
from ledgerscore.sources.tables import get_table_path
from ledgerscore.sources.versioned import KeyedTable, publish
from ledgerscore.sources.workspace import resolve_output_folder
from ledgerscore.stores.landing import LandingZone, JsonLinesLandingZone


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log row into a typed event, extracting the amount and token from its payload.

    Nothing is dropped or normalized: duplicates and rows without a wallet are kept. Unparseable amounts become 0.
    """
    return Inputs(spark, data_dir).events.selectExpr(*EVENT_COLUMNS)


def validate_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each input JSON file can be scored, and report the reason if it cannot.

    Returns each file's status, wallet key, record count and missing fields.
    """
    return files.validate_files(Inputs(spark, data_dir).files).selectExpr(
        "file_id", *files.VALIDATION_COLUMNS
    )


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the records of all valid JSON files into one table, and quarantine the invalid files.

    Files already ingested into ``output_dir`` by an earlier run are skipped.
    """
    landing_zone = LandingZone(
        spark, resolve_output_folder(spark, output_dir, "ingest_transaction_files")
    )
    landing_zone.land(Inputs(spark, data_dir).files)
    return landing_zone.records.read()


def land_json_lines(
    spark: SparkSession, input_path: str, output_dir: str
) -> JsonLinesLandingZone:
    """Ingest every JSON Lines file at ``input_path`` that is not already in ``output_dir``."""
    landing_zone = JsonLinesLandingZone(spark, output_dir)
    landing_zone.land(read_lines(spark, input_path))
    return landing_zone


def ingest_json_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the records of JSON Lines exports as typed events, and quarantine invalid lines with their raw text.

    Returns both, with one row per non-blank line. Delegates to ``land_json_lines``, which also accepts directories.
    """
    output_path = resolve_output_folder(spark, output_dir, "ingest_json_lines")
    return land_json_lines(
        spark, get_table_path(data_dir, "transaction_lines"), output_path
    ).lines()


def merge_transaction_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest version of every transaction by upserting the log one ingestion month at a time.

    A rerun skips unchanged months already in ``output_dir``, and fully re-merges any month with new rows.
    """
    output_path = resolve_output_folder(
        spark, output_dir, "merge_transaction_deliveries"
    )
    table = KeyedTable(
        spark, output_path, ["tx_id"], merge=quality.merge_deliveries, is_backfill=True
    )
    for batch in Inputs(spark, data_dir).monthly_deliveries():
        table.upsert(quality.deduplicate_transactions(batch.rows), batch.label)
    return table.read()


def load_unified_events(inputs: Inputs) -> DataFrame:
    """Load the events of all protocols into a common schema."""
    return protocols.unify_logs(
        inputs.events, inputs.table("protocol_events"), inputs.table("action_mappings")
    )


def unify_protocol_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the logs of all protocols as one table with standardized wallets, timestamps, actions and amounts.

    Unmapped actions become ``other``; ``source_action`` preserves the protocol's original action name.
    """
    return publish(
        load_unified_events(Inputs(spark, data_dir)),
        resolve_output_folder(spark, output_dir, "unify_protocol_logs"),
    )
