"""Jobs that run the corpus operators on a directory of tables, each called as ``job(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm.decontamination import flag_contamination
from ledgerscore.llm.edit_fingerprints import cluster_by_edit_distance
from ledgerscore.llm.licenses import scan_licenses
from ledgerscore.llm.line_templates import drop_recurring_lines
from ledgerscore.llm.main_text import extract_main_text
from ledgerscore.llm.mixing import plan_source_mix
from ledgerscore.llm.near_duplicates import cluster_near_duplicates
from ledgerscore.llm.quality import score_quality
from ledgerscore.sources.tables import read_table

# Selects the 20% of documents whose labels are held out of training.
HOLDOUT_CONDITION = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0"

# Weights assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality classifier's training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size, using ``SOURCE_WEIGHTS``."""

    def assign_weights(sources: Sequence[str | None]) -> list[int]:
        return [
            SOURCE_WEIGHTS[rank % len(SOURCE_WEIGHTS)] for rank in range(len(sources))
        ]

    mix = plan_source_mix(docs, assign_weights, budget=1.5, max_epochs=2)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    return scores.select(
        "doc_id", F.expr(HOLDOUT_CONDITION).alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's contribution to the standard source mix."""
    return plan_standard_mix(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each cluster."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity=0.85
    )


def edited_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's edit fingerprint and cluster duplicates within one edit per 100 characters."""
    return cluster_by_edit_distance(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document and where they appear."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the closest matching item."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose templates recur across documents."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents")).drop(
        "document"
    )
