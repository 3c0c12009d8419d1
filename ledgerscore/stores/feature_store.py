"""Maintain wallet features incrementally, without reprocessing historical transactions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.literals import aliased_columns, string
from ledgerscore.operators.features import derive_features
from ledgerscore.operators.summaries import (
    aggregate_event_facts,
    merge_facts,
    summarize_facts,
)
from ledgerscore.sources.versioned import PartitionedTable
from ledgerscore.vocabulary import FEATURES, WALLET


class FeatureStore:
    """Per-batch wallet facts that merge into the same features regardless of how the events were batched.

    Rows with a null wallet are also stored, since they may have the latest timestamp. Each batch's latest timestamp
    is saved in its commit metadata, so computing features requires only one scan of the facts.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.facts = PartitionedTable(spark, folder, "batch")

    def put(self, events: DataFrame, batch: str, label: str) -> None:
        """Replace the ``batch`` partition with facts from ``events``, unless ``label`` is already committed."""
        if label not in self.facts.finished_batches():
            observation = Observation()
            facts = aggregate_event_facts(events).observe(
                observation, *aliased_columns(last_ms="max(last_ms)")
            )
            self.facts.replace_partitions(
                facts.selectExpr("*", f"{string(batch)} AS batch"),
                [batch],
                label,
                observation,
            )

    def features(
        self, columns: Sequence[str] = FEATURES, batches: Collection[str] | None = None
    ) -> DataFrame:
        """Compute each wallet's features and ``last_batch`` (its greatest batch name) over all or the given batches."""
        facts = self.facts.read(batches)
        merged_facts = merge_facts(
            facts.filter(f"{WALLET} IS NOT NULL"), last_batch="max(batch)"
        )
        summaries = summarize_facts(merged_facts, last_batch="max(last_batch)")
        as_of_ms = self._latest_ms(batches)
        return derive_features(
            summaries.withColumn("as_of_ms", as_of_ms), [WALLET, "last_batch"], columns
        )

    def _latest_ms(self, batches: Collection[str] | None) -> Column:
        """Return the batches' latest timestamp from commit metadata, scanning the facts only if a commit lacks it."""
        commits = map(self.facts.details, self.facts.live_versions())
        latest_commits = {
            batch: commit for commit in commits for batch in commit["replaced"]
        }
        selected_commits = [
            commit
            for batch, commit in latest_commits.items()
            if batches is None or batch in batches
        ]
        if any("last_ms" not in commit for commit in selected_commits):
            return self.facts.read(batches).selectExpr("max(last_ms)").scalar()
        timestamps = [
            commit["last_ms"]
            for commit in selected_commits
            if commit["last_ms"] is not None
        ]
        return F.lit(max(timestamps, default=None)).cast("bigint")
