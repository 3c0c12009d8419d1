"""Jobs that score JSON transaction files and export the scores as JSON."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.errors import ModelError
from ledgerscore.functions.windows import over
from ledgerscore.model import ScoringModel
from ledgerscore.operators.assets import convert_to_common_unit
from ledgerscore.operators.cleaning import reinterpret_times_as_seconds
from ledgerscore.operators.features import (
    derive_features,
    features_from_summaries,
    wallet_features,
)
from ledgerscore.operators.files import (
    REJECTION_TYPE,
    get_rejected_files,
    parse_files_with_rejections,
)
from ledgerscore.operators.lines import COMMON_FIELDS, FieldMapping, map_records
from ledgerscore.operators.scoring import apply_model, score_features
from ledgerscore.operators.summaries import aggregate_event_facts, summarize_facts
from ledgerscore.operators.supervised import LinearModel, probability_to_score_expr
from ledgerscore.plans.inputs import CURRENT_MODEL, Inputs
from ledgerscore.plans.outcomes import predict_analyst_rating, predict_liquidation
from ledgerscore.sources.json_input import (
    is_parquet,
    read_json_archive,
    read_json_files,
    read_json_lines,
    read_lines,
)
from ledgerscore.sources.model_store import ModelFolder
from ledgerscore.sources.score_json import (
    SCORE_SCHEMA,
    ScoreExport,
    read_scores,
    write_score_object,
)
from ledgerscore.sources.tables import create_local_df, get_table_path
from ledgerscore.sources.versioned import Table, publish
from ledgerscore.sources.workspace import materialize, resolve_output_folder
from ledgerscore.vocabulary import FEATURES, WALLET

logger = logging.getLogger(__name__)

# Default model directory and output file for scoring.
DEFAULT_MODEL_DIR = "models/"
DEFAULT_OUTPUT_NAME = "generated_wallet_scores.json"

_MAX_LOGGED_REJECTIONS = 5
_ACTIVITY_COLUMNS = ("total_transactions", "last_transaction_recency_days")


@dataclass(frozen=True)
class FileScoringResult:
    """Scores read back from the output JSON file, and its path (None if there were no scores)."""

    scores: DataFrame
    path: str | None


def score_json(
    spark: SparkSession,
    input_path: str,
    model_dir: str = DEFAULT_MODEL_DIR,
    output_name: str = DEFAULT_OUTPUT_NAME,
    json_lines: bool = False,
    seconds: bool = False,
    as_of: datetime | None = None,
    assets: DataFrame | None = None,
) -> FileScoringResult:
    """Combine the JSON files at ``input_path`` into one log, and write a JSON object mapping wallets to scores.

    The output overwrites the file ``output_name`` regardless of size; nothing is written if there are no scores.
    Rejected files are listed with their reasons in the table ``<output_name>.d/rejected``.

    If ``seconds`` is set, timestamps are epoch seconds. ``as_of`` fixes the reference time for recency, so that no
    score depends on other wallets. ``assets`` is required only if the model expects normalized amounts.
    """
    model = _load_model(spark, model_dir, assets)
    events = read_json_events(spark, input_path, json_lines)
    if seconds:
        events = reinterpret_times_as_seconds(events)
    if model.normalized_amounts:
        events = convert_to_common_unit(events, assets)
    features = features_from_summaries(
        materialize_wallet_summaries(events, f"{output_name}.d"),
        model.feature_columns,
        as_of,
    )
    if write_score_object(score_features(features, model), output_name):
        return FileScoringResult(read_scores(spark, output_name), str(output_name))
    return FileScoringResult(create_local_df(spark, [], SCORE_SCHEMA), None)


def score_json_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
) -> DataFrame:
    """Score all input files as one log, and write a single JSON file mapping wallets to scores.

    Returns each wallet and its score as read back from that file. Delegates to ``score_json``, which also accepts
    directories.
    """
    output_path = resolve_output_folder(spark, output_dir, "score_json_folder")
    model_dir = f"{output_path}/{DEFAULT_MODEL_DIR}"
    ModelFolder(spark, model_dir).save(Inputs(spark, data_dir, model).model)
    archive_path = get_table_path(data_dir, "transaction_files")
    return score_json(
        spark, archive_path, model_dir, f"{output_path}/{DEFAULT_OUTPUT_NAME}"
    ).scores


def score_each_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
) -> DataFrame:
    """Score each input file as a separate log, and write one JSON score file per input file.

    Returns one row per file and wallet. Recency is relative to each file's latest timestamp, so files are scored
    independently. Rejected files are listed in the table ``rejected``, and a file without wallets gets no score file.
    """
    inputs = Inputs(spark, data_dir, model)
    output_path = resolve_output_folder(spark, output_dir, "score_each_file")
    keys = ["file_id", WALLET, "rejection"]
    summaries = summarize_facts(
        aggregate_event_facts(
            inputs.in_model_unit(parse_files_with_rejections(inputs.files)), keys
        ),
        keys,
    )
    # Each file is stored as a single row, so its wallets fit in one window partition.
    summaries = summaries.selectExpr(
        "*", f"max(last_ms) {over(['file_id'])} AS as_of_ms"
    )
    scored = apply_model(
        derive_features(summaries, keys, inputs.model.feature_columns),
        inputs.model,
        keys,
    )
    results = materialize(
        scored.select(*keys, *_ACTIVITY_COLUMNS, "cluster_id", "credit_score")
    )
    report_rejections(get_rejected_files(results), output_path)
    scores = results.filter(f"{WALLET} IS NOT NULL").drop("rejection")
    ScoreExport(spark, f"{output_path}/scores").write(
        scores, "concat('file-', string(file_id))"
    )
    return scores


def score_mapped(
    spark: SparkSession,
    input_path: str,
    mapping: FieldMapping,
    model_dir: str,
    output_dir: str,
    assets: DataFrame | None = None,
) -> DataFrame:
    """Combine the JSON Lines files at ``input_path`` using the field ``mapping``, and write the table ``scores``.

    The table ``files`` records the keys each file used, and the fields missing from each rejected file.
    """
    model = _load_model(spark, model_dir, assets)
    events, file_report = map_records(read_lines(spark, input_path), mapping)
    if not file_report.isEmpty():
        Table(spark, f"{output_dir}/files").replace(file_report)
    if model.normalized_amounts:
        events = convert_to_common_unit(events, assets)
    scores = apply_model(wallet_features(events, model.feature_columns), model).select(
        *(WALLET, "total_transactions", "active_days", "unique_tokens_interacted"),
        *("total_deposit_amount", "total_borrow_amount", "cluster_id", "credit_score"),
    )
    return (
        scores
        if events.filter(f"{WALLET} IS NOT NULL").isEmpty()
        else publish(scores, f"{output_dir}/scores")
    )


def score_mapped_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = CURRENT_MODEL,
) -> DataFrame:
    """Score all JSON Lines exports as one log, whether their records are nested or flat.

    Returns each wallet's score with a few features. Delegates to ``score_mapped``, which accepts any field mapping.
    """
    inputs = Inputs(spark, data_dir, model)
    output_path = resolve_output_folder(spark, output_dir, "score_mapped_records")
    model_dir = f"{output_path}/{DEFAULT_MODEL_DIR}"
    ModelFolder(spark, model_dir).save(inputs.model)
    assets = inputs.table("assets") if inputs.model.normalized_amounts else None
    return score_mapped(
        spark,
        get_table_path(data_dir, "transaction_lines"),
        COMMON_FIELDS,
        model_dir,
        output_path,
        assets,
    )


def predict_json(
    spark: SparkSession,
    input_path: str,
    liquidation_dir: str,
    rating_dir: str,
    output_dir: str,
) -> DataFrame:
    """Combine the JSON files at ``input_path``, apply two saved predictors, and write the table ``scores``.

    Runs inference only, without reading labels. Raises a ``ModelError`` naming any missing model artifact.
    Rejected files are listed in the table ``rejected``.
    """
    liquidation_model, rating_model = (
        LinearModel.load(ModelFolder(spark, path))
        for path in (liquidation_dir, rating_dir)
    )
    summaries = materialize_wallet_summaries(
        read_json_events(spark, input_path), output_dir
    )
    features = features_from_summaries(summaries)
    scores = features.selectExpr(
        WALLET,
        *_ACTIVITY_COLUMNS,
        f"{liquidation_model.aligned_to(FEATURES).prediction()} AS probability",
        f"{probability_to_score_expr('probability')} AS credit_score",
        f"{rating_model.aligned_to(FEATURES).score()} AS predicted_score",
    )
    return (
        scores
        if summaries.filter(f"{WALLET} IS NOT NULL").isEmpty()
        else publish(scores, f"{output_dir}/scores")
    )


def score_with_saved_predictors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute continuous scores for the wallets in the input files using saved liquidation and rating models.

    Any model missing from ``output_dir`` is first trained on the log; the input files are never used for training.
    Delegates scoring to ``predict_json``.
    """
    output_path = resolve_output_folder(
        spark, output_dir, "score_with_saved_predictors"
    )
    trainers = {
        f"{output_path}/liquidation_model": predict_liquidation,
        f"{output_path}/rating_model": predict_analyst_rating,
    }
    for model_dir, train in trainers.items():
        if not ModelFolder(spark, model_dir).exists():
            train(spark, data_dir, model_dir)
    return predict_json(
        spark, get_table_path(data_dir, "transaction_files"), *trainers, output_path
    )


def read_json_events(
    spark: SparkSession, path: str, json_lines: bool = False
) -> DataFrame:
    """Read the JSON at ``path`` as one event log, with the ``rejection`` rows from ``parse_files_with_rejections``.

    ``path`` can be a file, a directory, a glob, or a ``.parquet`` archive with one file per row.
    """
    if json_lines:
        return read_json_lines(spark, path).selectExpr(
            "*", f"CAST(NULL AS {REJECTION_TYPE}) AS rejection"
        )
    return parse_files_with_rejections(
        read_json_archive(spark, path)
        if is_parquet(path)
        else read_json_files(spark, path)
    )


def materialize_wallet_summaries(events: DataFrame, report_dir: str) -> DataFrame:
    """Materialize per-wallet summaries of ``read_json_events`` output while parsing, and report rejected files."""
    keys = [WALLET, "rejection"]
    summaries = materialize(summarize_facts(aggregate_event_facts(events, keys), keys))
    report_rejections(get_rejected_files(summaries), report_dir)
    return summaries


def _load_model(
    spark: SparkSession, model_dir: str, assets: DataFrame | None
) -> ScoringModel:
    model = ModelFolder(spark, model_dir).load()
    if model.normalized_amounts and assets is None:
        raise ModelError(
            f"the model in {model_dir} expects normalized amounts, so it needs an asset table"
        )
    return model


def report_rejections(rejected_files: DataFrame, report_dir: str) -> None:
    """Record all rejected files in the table ``rejected`` under ``report_dir``, and log a few examples."""
    report = Table(rejected_files.sparkSession, f"{report_dir}/rejected")
    examples = rejected_files.head(_MAX_LOGGED_REJECTIONS)
    if examples or report.exists():
        report.replace(rejected_files)
    if examples:
        formatted_examples = ", ".join(
            f"{row.file_name} ({row.status})" for row in examples
        )
        logger.warning(
            "rejected files are listed in %s, among them %s",
            report.path,
            formatted_examples,
        )
