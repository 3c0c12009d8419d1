"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and mixing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.llm import stages

STAGES = [
    ("quality", stages.keep_good_documents),
    ("line_dedup", stages.drop_boilerplate_lines),
    ("near_dedup", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_contaminated_documents),
    ("mixing", stages.mix_to_target_weights),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir`` and return each retained document's mix allocation.

    Each stage writes its output as Parquet to ``output_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. With ``resume``, an interrupted run continues after the last completed stage.
    """
    return stages.run_stages(spark, STAGES, sf_dir, output_dir, resume)
