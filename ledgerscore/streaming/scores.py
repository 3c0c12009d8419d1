"""Streaming credit scoring with a fixed or adaptive model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerscore.functions.times import DAY_MS
from ledgerscore.model import ScoringModel
from ledgerscore.operators.features import derive_features
from ledgerscore.operators.kmeans import Clustering, compute_cluster_stats
from ledgerscore.operators.scoring import apply_model, point_array_expr, project
from ledgerscore.operators.segments import refit_bands
from ledgerscore.operators.summaries import aggregate_running_summaries
from ledgerscore.operators.training import score_with_bands
from ledgerscore.sources.model_store import ModelFolder
from ledgerscore.sources.versioned import KeyedTable
from ledgerscore.streaming.base import StreamJob, cached, for_each_batch
from ledgerscore.vocabulary import WALLET

_STATE_COLUMNS = (WALLET, "summary", "last_batch")
_SCORE_COLUMNS = (
    "total_transactions",
    "last_transaction_recency_days",
    "cluster_id",
    "credit_score",
)


@dataclass(frozen=True)
class CommitMetadata:
    """Metadata of a score table commit: the latest event time and progress since the last sweep (full rescore)."""

    latest_ms: int | None = None
    swept_ms: int | None = None
    swept_batch: str = ""
    swept_wallets: int = 0
    changes: int = 0


class LiveScores(StreamJob):
    """Incrementally maintains scores that match batch scoring over all events processed so far.

    Wallet summaries are held in Spark's state store. Each batch upserts the summaries and scores of its own
    wallets without reading the table. Once the latest event time has advanced by a day, every wallet's recency
    is stale, which triggers a full rescore (a *sweep*). Between sweeps, ``result`` recomputes recency and scores
    on read, so it is always exact, even after a restart with a different model.
    """

    def __init__(self, spark: SparkSession, folder: str, model: ScoringModel) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.scores = KeyedTable(spark, f"{folder}/scores", [WALLET])

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "summaries": for_each_batch(
                aggregate_running_summaries(stream), self.apply, mode="update"
            )
        }

    def result(self) -> DataFrame:
        return self._scored(self._features(self.scores.read(), self.progress())).select(
            WALLET, *_SCORE_COLUMNS
        )

    def progress(self) -> CommitMetadata:
        metadata = (
            self.scores.details(self.scores.versions[-1])["progress"]
            if self.scores.exists()
            else {}
        )
        return CommitMetadata(**metadata)

    def apply(self, summaries: DataFrame, batch: str) -> None:
        """Score and store the wallet summaries updated by a batch."""
        summary_struct = F.struct(*summaries.drop(WALLET).columns)
        with cached(
            summaries.select(
                WALLET,
                summary_struct.alias("summary"),
                F.lit(batch).alias("last_batch"),
            )
        ) as updates:
            # Run this action for replayed batches too, because the state store commits only once its rows are read.
            num_wallets, batch_latest_ms = updates.selectExpr(
                f"count({WALLET})", "max(summary.last_ms)"
            ).collect()[0]
            if batch in self.scores.finished_batches():
                return
            progress = self.progress()
            latest_ms = max(
                (ts for ts in (progress.latest_ms, batch_latest_ms) if ts is not None),
                default=None,
            )
            progress = replace(
                progress, latest_ms=latest_ms, changes=progress.changes + num_wallets
            )
            state_rows = updates.filter(f"{WALLET} IS NOT NULL")
            if self._is_sweep_due(progress):
                self._sweep(
                    self._features(self.scores.after(state_rows), progress),
                    progress,
                    batch,
                )
            else:
                self.scores.upsert(
                    self._scored(self._features(state_rows, progress)),
                    batch,
                    progress=asdict(progress),
                )

    def _is_sweep_due(self, progress: CommitMetadata) -> bool:
        if progress.swept_ms is None:
            return progress.latest_ms is not None
        return progress.latest_ms - progress.swept_ms >= DAY_MS

    def _sweep(self, features: DataFrame, progress: CommitMetadata, batch: str) -> None:
        new_progress = replace(
            progress, swept_ms=progress.latest_ms, swept_batch=batch, changes=0
        )
        self.scores.replace(
            self._scored(features), batch, progress=asdict(new_progress)
        )

    def _features(self, state_rows: DataFrame, progress: CommitMetadata) -> DataFrame:
        summaries = state_rows.select(
            *_STATE_COLUMNS,
            "summary.*",
            F.lit(progress.latest_ms).cast("long").alias("as_of_ms"),
        )
        return derive_features(summaries, _STATE_COLUMNS, self.model.feature_columns)

    def _scored(self, features: DataFrame) -> DataFrame:
        return apply_model(features, self.model, _STATE_COLUMNS).select(
            *_STATE_COLUMNS, *_SCORE_COLUMNS
        )


class AdaptiveScores(LiveScores):
    """Maintains streaming scores with a model whose segments adapt to population drift.

    The model is updated only in a sweep (full rescore), which is also triggered once updates exceed ``sweep_share``
    of the wallet count, so that sweep cost stays proportional to batch cost. Each centroid then moves towards the
    mean of its members active since the last sweep, with a step size of ``learning_rate`` times the fraction of all
    wallets that were active, and score bands are reassigned by goodness. The scaler and PCA components stay fixed,
    so each cluster keeps its ID and meaning. Wallets are weighted equally regardless of transaction count. Every
    model version is saved in ``models``, where batch jobs can load it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: ScoringModel,
        weights: DataFrame,
        learning_rate: float = 0.5,
        sweep_share: float = 0.1,
    ) -> None:
        model.require_clusters()
        self.models = ModelFolder(spark, f"{folder}/models")
        super().__init__(
            spark, folder, self.models.load() if self.models.exists() else model
        )
        self.weights = weights
        self.learning_rate = learning_rate
        self.sweep_share = sweep_share

    def result(self) -> DataFrame:
        return score_with_bands(
            self._features(self.scores.read(), self.progress()), self.model
        )

    def _is_sweep_due(self, progress: CommitMetadata) -> bool:
        return (
            progress.changes > self.sweep_share * progress.swept_wallets
            or super()._is_sweep_due(progress)
        )

    def _sweep(self, features: DataFrame, progress: CommitMetadata, batch: str) -> None:
        with cached(features):
            num_wallets = features.count()
            if progress.changes and batch not in self.models.finished_batches():
                active_features = features.filter(
                    F.col("last_batch") > progress.swept_batch
                )
                self.model = refit_bands(
                    features, self._moved(active_features, num_wallets), self.weights
                )
                self.models.save(self.model, batch)
            super()._sweep(
                features, replace(progress, swept_wallets=num_wallets), batch
            )

    def _moved(self, active_features: DataFrame, num_wallets: int) -> ScoringModel:
        centroids = np.array(self.model.centroids)
        points = project(active_features, self.model).selectExpr(
            point_array_expr(self.model)
        )
        [cluster_stats] = compute_cluster_stats(points, [Clustering(centroids)])
        step_size = self.learning_rate * cluster_stats.sizes.sum() / num_wallets
        return replace(
            self.model,
            centroids=(centroids + step_size * cluster_stats.shifts).tolist(),
        )
