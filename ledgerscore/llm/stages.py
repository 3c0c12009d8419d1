"""Five corpus pipeline stages, each called as ``stage(spark, docs, data_dir)``.

All but the last return the retained rows with their input columns, regardless of column names. Filtering is keyed
on ``doc_id``: rows with a null ID are dropped, and rows with the same ID get the same decision. Empty input
produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.llm.decontamination import find_benchmark_matches
from ledgerscore.llm.frames import annotate_texts, join_lookup
from ledgerscore.llm.jobs import plan_standard_mix, training_labels
from ledgerscore.llm.line_templates import drop_recurring_lines
from ledgerscore.llm.near_duplicates import cluster_near_duplicates
from ledgerscore.llm.quality import score_quality
from ledgerscore.sources.filesystem import Storage
from ledgerscore.sources.tables import read_table
from ledgerscore.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return _exclude_documents(
        docs,
        score_quality(docs, training_labels(spark, data_dir)).filter("predicted = 0"),
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove recurring lines, update ``n_chars``, and drop documents that become blank as a result.

    Each line template is kept in the first document that contains it, so one copy of a duplicated article remains.
    """
    cleaned = drop_recurring_lines(docs, keep_first=True)
    cleaned = cleaned.filter(
        r"doc_id IS NOT NULL AND (n_dropped = 0 OR text RLIKE '\\S')"
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.col("n_dropped") > 0,
            F.length("text").cast(docs.schema["n_chars"].dataType),
        )
        document = document.withField(
            "n_chars", n_chars.otherwise(F.col("document.n_chars"))
        )
    return cleaned.select(document.alias("document")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (similarity threshold 0.8), then deduplicate by ID."""
    retained = _exclude_documents(
        docs, cluster_near_duplicates(docs, similarity=0.8).filter("NOT kept")
    )
    duplicate_ids = materialize(
        retained.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return retained
    deduplicated = join_lookup(
        _wrap_documents(retained), duplicate_ids, ["doc_id"]
    ).groupBy("doc_id")
    deduplicated = deduplicated.agg(
        F.min_by("document", F.md5(F.to_json("document"))).alias("document")
    )
    return _exclude_documents(retained, duplicate_ids).union(
        deduplicated.select("document.*")
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of a benchmark item."""
    return _exclude_documents(
        docs, find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    return plan_standard_mix(docs)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run named stages on ``documents`` in order, writing each output as Parquet for the next stage to read.

    Each output is renamed to its final path only once complete, at which point the stage's intermediate tables
    are released. With ``resume``, the initial stages completed by an interrupted run over the same input are
    skipped and their outputs in ``output_dir`` are reused. Any other existing output raises ``FileExistsError``.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus")
    storage = Storage(spark, folder)
    docs = read_table(spark, data_dir, "documents")
    for stage_no, (name, stage) in enumerate(stages, start=1):
        output_path = f"{folder}/{stage_no}-{name}"
        if not storage.exists(output_path):
            staging_path = f"{folder}/_{uuid4().hex}"
            resume = False
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.parquet(staging_path)
            storage.rename(staging_path, output_path)
        elif not resume:
            raise FileExistsError(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.struct("*").alias("document")).filter(
        "doc_id IS NOT NULL"
    )


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = excluded_docs.select(
        "doc_id", F.lit(True).alias("unwanted")
    ).distinct()
    return (
        annotate_texts(_wrap_documents(docs), excluded_ids, ["doc_id"])
        .filter("unwanted IS NULL")
        .select("document.*")
    )
