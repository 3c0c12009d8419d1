"""Published score tables with change tracking for each scoring run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.functions.windows import over
from ledgerscore.sources.versioned import KeyedTable, Table
from ledgerscore.vocabulary import WALLET

_CHANGE_TYPE_EXPR = "IF(previous_score IS NULL, 'inserted', 'updated')"


class ScoreTable:
    """Scores keyed by wallet, with a change log of the inserts and updates from every run after the first."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.scores = KeyedTable(spark, f"{folder}/scores", [WALLET])
        self.change_log = Table(spark, f"{folder}/change_log")

    def refresh(self, scores: DataFrame, run: int) -> None:
        """Upsert the scores of a run. Idempotent for a given run number.

        Changes are logged first and then applied from the log, so both tables stay consistent after an interruption.
        """
        if str(run) in self.scores.finished_batches():
            return
        new_scores = scores.selectExpr(
            WALLET, "credit_score", f"{run} AS changed_in_run"
        )
        if not self.scores.exists():
            self.scores.upsert(
                new_scores.selectExpr("*", "int(NULL) AS previous_score"), str(run)
            )
            return
        previous_scores = self.scores.read().selectExpr(
            WALLET, "credit_score AS previous_score"
        )
        changes = new_scores.join(previous_scores, WALLET, "left").filter(
            "NOT credit_score <=> previous_score"
        )
        self.change_log.append(
            changes.selectExpr("*", f"{_CHANGE_TYPE_EXPR} AS change_kind"), str(run)
        )
        self.scores.upsert(
            self.change_log.read()
            .filter(f"changed_in_run = {run}")
            .drop("change_kind"),
            str(run),
        )

    def read(self) -> DataFrame:
        """Return each wallet's current score, its score before the latest run, and its change type in that run."""
        current_scores = self.scores.read()
        is_changed = f"changed_in_run = {self.scores.versions[-1].batch}"
        return current_scores.selectExpr(
            WALLET,
            "credit_score",
            f"IF({is_changed}, previous_score, credit_score) AS previous_score",
            f"IF({is_changed}, {_CHANGE_TYPE_EXPR}, 'unchanged') AS change_kind",
            "changed_in_run",
        )


class ScoreHistory:
    """Scores keyed by wallet, with a log of every new or changed score. Run numbers auto-increment from 1.

    A run is logged first and is committed only once applied to the score table, so the two stay consistent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = str(folder)
        self.scores = KeyedTable(spark, f"{folder}/scores", [WALLET])
        self.log = Table(spark, f"{folder}/history")

    def last_basis(self) -> dict:
        """Return the input metadata of the latest run, or an empty dict if there are no runs yet."""
        return (
            self.log.details(self.log.versions[-1])["basis"]
            if self.log.exists()
            else {}
        )

    def refresh(self, scores: DataFrame, input_metadata: Mapping[str, object]) -> None:
        """Recover any interrupted run, then commit these scores as a new run unless ``input_metadata`` is unchanged."""
        self._publish_logged_run()
        if input_metadata == self.last_basis():
            return
        changes = scores.selectExpr(
            WALLET, f"{len(self.log.versions) + 1} AS from_run", "credit_score"
        )
        if self.scores.exists():
            previous_scores = self.scores.read().selectExpr(
                WALLET, "credit_score AS previous_score"
            )
            changes = changes.join(previous_scores, WALLET, "left").filter(
                "NOT credit_score <=> previous_score"
            )
        else:
            changes = changes.selectExpr("*", "int(NULL) AS previous_score")
        self.log.append(changes, basis=input_metadata)
        self._publish_logged_run()

    def read(self) -> DataFrame:
        """Return the SCD Type 2 score history, valid from ``from_run`` until ``until_run`` (null if current)."""
        committed_changes = self.log.read().filter(
            f"from_run <= {len(self.scores.versions)}"
        )
        until_run_expr = f"lead(from_run) {over([WALLET], 'from_run')} AS until_run"
        return committed_changes.selectExpr(
            WALLET, "from_run", until_run_expr, "credit_score", "previous_score"
        )

    def _publish_logged_run(self) -> None:
        if len(self.log.versions) > len(self.scores.versions):
            self.scores.upsert(self.log.read_last_write().drop("previous_score"))
