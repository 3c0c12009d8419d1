"""Jobs that compute current and historical wallet scores from the transaction log."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.functions.times import timestamp_literal
from ledgerscore.operators import history, protocols, segments
from ledgerscore.operators.cleaning import clean_events
from ledgerscore.operators.features import wallet_features
from ledgerscore.operators.scoring import score_features, score_with_models
from ledgerscore.plans.ingest import load_unified_events
from ledgerscore.plans.inputs import CURRENT_MODEL, MonthlyBatch, Inputs
from ledgerscore.sources.score_json import ScoreExport
from ledgerscore.sources.versioned import PartitionedTable, publish
from ledgerscore.sources.workspace import materialize, resolve_output_folder
from ledgerscore.stores.feature_store import FeatureStore
from ledgerscore.stores.score_table import ScoreHistory, ScoreTable
from ledgerscore.vocabulary import WALLET


def score_wallets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
) -> DataFrame:
    """Compute a credit score for every wallet and overwrite the score table.

    Nothing is written if the log has no wallets. A missing or unusable model raises a ``ModelError``.
    """
    inputs = Inputs(spark, data_dir, model)
    scores = inputs.scores
    if inputs.events.filter(f"{WALLET} IS NOT NULL").isEmpty():
        return scores
    return publish(scores, resolve_output_folder(spark, output_dir, "score_wallets"))


def continuous_wallet_scores(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Compute a continuous score for each wallet within its cluster's score band, based on its goodness.

    Returns one row per wallet. ``goodness`` is the weighted sum of its scaled features. ``continuous_score``
    is bounded by the band, which preserves the cluster ranking.
    """
    inputs = Inputs(spark, data_dir, model)
    return segments.compute_continuous_scores(
        inputs.model_features, inputs.model, inputs.table("goodness_weights")
    )


def sender_fallback_scores(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Compare each address's scores as a sender and as a wallet, with null for a role it never appears in.

    Exports without a wallet column fall back to the sender, which may be a relayer. This shows the resulting bias.
    """
    inputs = Inputs(spark, data_dir, model)
    events = inputs.in_model_unit(clean_events(inputs.log, keep=["from_address"]))
    return protocols.compute_scores_by_role(events, inputs.model)


def score_with_every_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every wallet with each usable model in the bundle table. Unusable models are logged and skipped.

    Returns one row per model and wallet. Features are computed once, and each model selects the columns it needs.
    """
    inputs = Inputs(spark, data_dir)
    return score_with_models(
        materialize(wallet_features(inputs.events)), inputs.usable_models()
    )


def export_score_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
    prefix_length: int = 4,
) -> DataFrame:
    """Export all scores as one sorted JSON object per address prefix, then read them back and return them.

    Lowercase alphanumeric prefixes are used in file names as is; all others are hex-encoded.
    """
    shard_expr = f"left({WALLET}, {prefix_length})"
    file_name_expr = rf"concat('shard-', IF({shard_expr} RLIKE r'^[0-9a-z]+\z', {shard_expr}, concat('hex-', hex({shard_expr}))))"
    export = ScoreExport(
        spark, resolve_output_folder(spark, output_dir, "export_score_shards")
    )
    export.write(materialize(Inputs(spark, data_dir, model).scores), file_name_expr)
    return export.read().selectExpr(
        WALLET, f"{shard_expr} AS shard", "key_position", "credit_score"
    )


def upsert_score_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
    first_run_until: datetime = datetime(2024, 6, 1),
) -> DataFrame:
    """Publish scores from rows ingested before ``first_run_until``, then upsert scores from the full log.

    The second run writes only wallets with new or changed scores and records them in a change log.
    """
    inputs = Inputs(spark, data_dir, model)
    table = ScoreTable(
        spark, resolve_output_folder(spark, output_dir, "upsert_score_table")
    )
    initial_events = inputs.events.filter(
        f"ingested_at < {timestamp_literal(first_run_until)}"
    )
    table.refresh(
        score_features(inputs.features_of(initial_events), inputs.model), run=1
    )
    table.refresh(inputs.scores, run=2)
    return table.read()


def refresh_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
) -> DataFrame:
    """Incrementally refresh the scores in ``output_dir`` from the current log and return the score history.

    Only new and changed wallets are written. Rerunning with the same log and model is a no-op. The history has
    one row per version of a wallet's score (SCD Type 2), with the runs that created and superseded it.
    """
    inputs = Inputs(spark, data_dir, model)
    table = ScoreHistory(
        spark, resolve_output_folder(spark, output_dir, "refresh_scores")
    )
    _refresh_score_table(inputs, table, inputs.monthly_deliveries())
    return table.read()


def refresh_score_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
) -> DataFrame:
    """Backfill and return the score history by replaying ``refresh_scores`` for each ingestion month.

    A rerun resumes from the last month processed in ``output_dir``.
    """
    inputs = Inputs(spark, data_dir, model)
    table = ScoreHistory(
        spark, resolve_output_folder(spark, output_dir, "refresh_score_history")
    )
    batches = inputs.monthly_deliveries()
    last_processed_month = max(table.last_basis().get("months", []), default="")
    for batch_count, batch in enumerate(batches, start=1):
        if batch.month >= last_processed_month:
            _refresh_score_table(inputs, table, batches[:batch_count])
    return table.read()


def _refresh_score_table(
    inputs: Inputs, table: ScoreHistory, deliveries: Sequence[MonthlyBatch]
) -> None:
    """Refresh scores from the given monthly batches, reading only the months that changed since the last run."""
    model = inputs.model
    store = FeatureStore(
        inputs.spark,
        f"{table.folder}/{'valued' if model.normalized_amounts else 'raw'}_facts",
    )
    for batch in deliveries:
        store.put(
            inputs.in_model_unit(clean_events(batch.rows)), batch.month, batch.label
        )
    labels_by_month = {batch.month: batch.label for batch in deliveries}
    lineage = {
        "months": labels_by_month,
        "model": sha256(json.dumps(asdict(model), sort_keys=True).encode()).hexdigest(),
    }
    table.refresh(
        score_features(store.features(model.feature_columns, labels_by_month), model),
        lineage,
    )


def multi_protocol_scores(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Compare each wallet's score across all protocols with its score on the main protocol alone.

    Addresses that differ only in case or padding are treated as one wallet. ``main_only_score`` is null for a
    wallet that never used the main protocol.
    """
    inputs = Inputs(spark, data_dir, model)
    return protocols.compute_cross_protocol_scores(
        inputs.in_model_unit(load_unified_events(inputs)), inputs.model
    )


def recent_activity_scores(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL, hours: int = 720
) -> DataFrame:
    """Compare each wallet's score over a lookback window of ``hours`` (30 days by default) with its lifetime score.

    The window ends at the log's latest event. A wallet with no rows in the window has no recent score.
    """
    inputs = Inputs(spark, data_dir, model)
    return history.recent_scores(
        inputs.in_model_unit(inputs.events), inputs.model, hours
    )


def point_in_time_scores(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Compute the wallet's score as of each review request, using only transactions ingested by then.

    Use this to audit past decisions: late-arriving events are excluded, and recency is measured at request time.
    A request for a wallet that was unknown at the time has ``known_rows`` 0 and no score.
    """
    inputs = Inputs(spark, data_dir, model)
    events = inputs.in_model_unit(inputs.events)
    return history.point_in_time_scores(
        events, inputs.table("review_requests"), inputs.model
    )


def monthly_score_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
    only_month: date | None = None,
) -> DataFrame:
    """Write month-end score snapshots for every wallet, partitioned by month.

    If ``only_month`` is set, only that month's partition is overwritten.
    """
    table = PartitionedTable(
        spark,
        resolve_output_folder(spark, output_dir, "monthly_score_history"),
        "snapshot_month",
    )
    inputs = Inputs(spark, data_dir, model)
    if only_month is None:
        table.replace(_compute_monthly_scores(inputs))
    else:
        month_start = datetime(only_month.year, only_month.month, 1)
        events_to_month_end, _ = inputs.events_around(
            (month_start + timedelta(days=31)).replace(day=1)
        )
        snapshots = history.monthly_scores(
            inputs.in_model_unit(events_to_month_end), inputs.model
        )
        table.replace_partitions(snapshots, [month_start.date()])
    return table.read()


def score_migration(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Count wallet transitions between score levels across consecutive month-end snapshots.

    Returns one row per month, previous score and new score, including unchanged scores. A wallet is counted from
    its second snapshot onward.
    """
    return history.score_migration(
        _compute_monthly_scores(Inputs(spark, data_dir, model))
    )


def score_stability_index(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Compute the population stability index between consecutive month-end scores. Above 0.25 is significant drift."""
    return history.population_stability_index(
        _compute_monthly_scores(Inputs(spark, data_dir, model))
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, model: str = CURRENT_MODEL
) -> DataFrame:
    """Compute monthly retention for wallet cohorts, grouped by first active month and initial score.

    ``active_wallets`` have an event in the month; ``remaining_wallets`` have one in that month or later.
    """
    inputs = Inputs(spark, data_dir, model)
    return history.cohort_retention(inputs.in_model_unit(inputs.events), inputs.model)


def _compute_monthly_scores(inputs: Inputs) -> DataFrame:
    return history.monthly_scores(inputs.in_model_unit(inputs.events), inputs.model)
