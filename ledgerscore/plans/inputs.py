"""Input tables and preprocessing steps shared by most jobs."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.functions.literals import aliased_columns
from ledgerscore.functions.times import to_epoch_ms, utc_month
from ledgerscore.model import ScoringModel
from ledgerscore.operators.assets import convert_to_common_unit
from ledgerscore.operators.cleaning import clean_events, resolve_log_columns
from ledgerscore.operators.features import wallet_features
from ledgerscore.operators.scoring import score_features
from ledgerscore.session import set_defaults
from ledgerscore.sources.json_input import read_json_archive
from ledgerscore.sources.model_store import (
    ModelFolder,
    load_bundled_model,
    load_bundled_models,
)
from ledgerscore.sources.tables import read_table, get_table_path

logger = logging.getLogger(__name__)

CURRENT_MODEL = "current"
PREVIOUS_MODEL = "previous"


class MonthlyBatch(NamedTuple):
    """All log ``rows`` ingested in one UTC ``month``. The ``label`` changes whenever the rows change."""

    month: str
    label: str
    rows: DataFrame


class Inputs:
    """Lazy access to a directory of input tables and the selected model.

    Every job starts by creating an instance, so the constructor also applies the session's performance defaults.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
    ) -> None:
        set_defaults(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.model_name = str(model)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def log(self) -> DataFrame:
        return self.table("wallet_transactions")

    @cached_property
    def files(self) -> DataFrame:
        """The input JSON transaction files."""
        return read_json_archive(
            self.spark, get_table_path(self.data_dir, "transaction_files")
        )

    @cached_property
    def events(self) -> DataFrame:
        return clean_events(self.log)

    @cached_property
    def valued_events(self) -> DataFrame:
        """The events with amounts converted to the common unit."""
        return convert_to_common_unit(self.events, self.table("assets"))

    @cached_property
    def model(self) -> ScoringModel:
        """The validated model, loaded from a directory if its name has a slash, otherwise from the bundle table."""
        if "/" in self.model_name:
            return ModelFolder(self.spark, self.model_name).load()
        return load_bundled_model(self.table("model_bundles"), self.model_name)

    @cached_property
    def model_features(self) -> DataFrame:
        """The model's input features, computed over the full log."""
        return self.features_of(self.events)

    @cached_property
    def scores(self) -> DataFrame:
        return score_features(self.model_features, self.model)

    def in_model_unit(self, events: DataFrame) -> DataFrame:
        """Convert event amounts to the common unit if the model was trained on normalized amounts."""
        return (
            convert_to_common_unit(events, self.table("assets"))
            if self.model.normalized_amounts
            else events
        )

    def features_of(
        self, events: DataFrame, wallets: DataFrame | None = None
    ) -> DataFrame:
        """Compute the model's input features from ``events``, optionally restricted to ``wallets``."""
        return wallet_features(
            self.in_model_unit(events), self.model.feature_columns, wallets=wallets
        )

    def events_around(self, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
        """Return the events before ``cutoff`` and those at or after it. Both filters are pushed down to Parquet."""
        is_before = (
            f"`{resolve_log_columns(self.log)['time']}` < {to_epoch_ms(cutoff)}L"
        )
        return clean_events(self.log.filter(is_before)), clean_events(
            self.log.filter(f"NOT {is_before}")
        )

    def monthly_deliveries(self) -> list[MonthlyBatch]:
        """Split the log into batches by ingestion month, oldest first.

        Each label includes the month's row count and a checksum of its IDs and ingestion times, so new rows are
        detected regardless of their timestamps. An empty log yields one empty batch so that tables are still created.
        """
        checksum = "sum(CAST(shiftrightunsigned(xxhash64(tx_id, ingested_at), 1) AS DECIMAL(19)))"
        monthly_stats = self.log.groupBy(
            *aliased_columns(month=f"string({utc_month('ingested_at')})")
        ).agg(
            *aliased_columns(
                content=f"concat(count(*), '_', {checksum})",
                first="unix_micros(min(ingested_at))",
                last="unix_micros(max(ingested_at))",
            )
        )
        batches = []
        for month, fingerprint, min_us, max_us in sorted(monthly_stats.collect()) or [
            ("1970-01-01", "0", 0, 0)
        ]:
            is_in_batch = f"ingested_at >= timestamp_micros({min_us}L) AND ingested_at <= timestamp_micros({max_us}L)"
            batches.append(
                MonthlyBatch(
                    month, f"{month}_{fingerprint}", self.log.filter(is_in_batch)
                )
            )
        return batches

    def usable_models(self) -> dict[str, ScoringModel]:
        """Return the usable models in the bundle table by name, logging a warning for each one skipped."""
        usable = {}
        for name, model in load_bundled_models(self.table("model_bundles")).items():
            if validation_error := model.defect():
                logger.warning(
                    "skipping model %s as unusable: %s", name, validation_error
                )
            else:
                usable[name] = model
        return usable
