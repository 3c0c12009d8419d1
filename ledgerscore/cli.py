"""Command-line interface to score JSON files, train a model, or run any job on a directory of tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerscore.catalog import get_jobs
from ledgerscore.errors import InputError, ModelError
from ledgerscore.operators.cleaning import clean_events, reinterpret_times_as_seconds
from ledgerscore.operators.files import get_rejected_files
from ledgerscore.plans import file_scoring
from ledgerscore.plans.file_scoring import DEFAULT_MODEL_DIR, DEFAULT_OUTPUT_NAME
from ledgerscore.plans.ingest import land_json_lines
from ledgerscore.plans.training import train_and_save
from ledgerscore.session import build_session
from ledgerscore.sources.json_input import is_parquet
from ledgerscore.sources.workspace import materialize
from ledgerscore.vocabulary import EXTRA_FEATURES, FEATURES

_OPTION_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(
        settings=dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    )
    try:
        options.pop("command")(spark, **options)
    except (InputError, ModelError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerscore", description="Wallet features and credit scores on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True)

    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--model-dir",
        default=DEFAULT_MODEL_DIR,
        help="the model folder (default: %(default)s)",
    )
    shared.add_argument(
        "--json-lines",
        action="store_true",
        help="the input has one JSON record per line",
    )
    shared.add_argument(
        "--seconds",
        action="store_true",
        help="timestamps are in seconds, not milliseconds",
    )
    shared.add_argument(
        "--assets", help="Parquet table of tokens, for amounts in a common unit"
    )

    score = commands.add_parser(
        "score",
        parents=[shared],
        help="turn JSON transactions into a JSON file of scores",
    )
    score.add_argument(
        "input_path",
        help="a JSON file, a folder or glob of them, or a .parquet archive of files",
    )
    score.add_argument(
        "output_name",
        nargs="?",
        default=DEFAULT_OUTPUT_NAME,
        help="default: %(default)s",
    )
    score.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="measure recency to this time, not to the latest",
    )
    score.set_defaults(command=_run_scoring)

    train = commands.add_parser(
        "train", parents=[shared], help="train a scoring model and save it"
    )
    train.add_argument("log_path", help="a .parquet transaction log, or JSON files")
    train.add_argument("--clusters", type=int, default=5, help="default: %(default)s")
    train.add_argument(
        "--variance-share", type=float, default=0.95, help="default: %(default)s"
    )
    train.add_argument(
        "--weights",
        help="Parquet table of goodness weights, in place of the built-in ones",
    )
    train.add_argument(
        "--extra-features",
        action="store_true",
        help="also train on the four optional features",
    )
    train.add_argument(
        "--features",
        action="append",
        default=[],
        help="Parquet table of further features per wallet",
    )
    train.add_argument("--seed", type=int, default=0)
    train.set_defaults(command=_run_training)

    mapped = commands.add_parser(
        "score-mapped", help="score JSON Lines whose fields have other names"
    )
    mapped.add_argument(
        "input_path", help="a JSON Lines file, or a folder or glob of them"
    )
    mapped.add_argument(
        "mapping",
        type=json.loads,
        help="JSON: the keys for wallet, time, action, amount and token",
    )
    mapped.add_argument("model_dir")
    mapped.add_argument("output_dir")
    mapped.set_defaults(command=file_scoring.score_mapped)

    predict = commands.add_parser(
        "predict",
        help="score JSON transactions with saved liquidation and rating models",
    )
    for arg_name in ("input_path", "liquidation_dir", "rating_dir", "output_dir"):
        predict.add_argument(arg_name)
    predict.set_defaults(command=file_scoring.predict_json)

    land = commands.add_parser(
        "land", help="land JSON Lines files as a typed table, with a quarantine"
    )
    land.add_argument(
        "input_path", help="a JSON Lines file, or a folder or glob of them"
    )
    land.add_argument("output_dir")
    land.set_defaults(command=land_json_lines)

    job_parsers = commands.add_parser(
        "run", help="run a job on a folder of tables"
    ).add_subparsers(required=True, metavar="JOB")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        _add_job_options(
            job_parsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add the common job arguments and a CLI option for each of the job's optional parameters."""
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--result",
        help="write the returned rows to this new Parquet folder instead of showing some",
    )
    type_hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        converter = _OPTION_PARSERS[
            (get_args(type_hints[name]) or [type_hints[name]])[0]
        ]
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )
    parser.set_defaults(command=_run_job, job=job)


def _run_scoring(spark: SparkSession, assets: str | None, **options: object) -> None:
    result = file_scoring.score_json(
        spark, assets=_read_optional_parquet(spark, assets), **options
    )
    print(
        f"wrote {result.path}"
        if result.path
        else "the input has no wallet to score; nothing was written"
    )


def _run_training(
    spark: SparkSession,
    log_path: str,
    model_dir: str,
    json_lines: bool,
    seconds: bool,
    weights: str | None,
    assets: str | None,
    extra_features: bool,
    features: Sequence[str],
    **options: object,
) -> None:
    if is_parquet(log_path):
        events = clean_events(spark.read.parquet(log_path))
    else:
        events = materialize(file_scoring.read_json_events(spark, log_path, json_lines))
        file_scoring.report_rejections(get_rejected_files(events), model_dir)
    if seconds:
        events = reinterpret_times_as_seconds(events)
    columns = FEATURES + EXTRA_FEATURES if extra_features else FEATURES
    tables = {
        "weights": _read_optional_parquet(spark, weights),
        "assets": _read_optional_parquet(spark, assets),
    }
    feature_tables = [spark.read.parquet(path) for path in features]
    scores = train_and_save(
        events,
        model_dir,
        columns=columns,
        further_features=feature_tables,
        **tables,
        **options,
    )
    scores.groupBy("cluster_id", "goodness", "credit_score").count().orderBy(
        "credit_score"
    ).show()


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    result: str | None,
    **options: object,
) -> None:
    df = job(spark, **options)
    if result:
        df.write.parquet(result)
    else:
        df.show(truncate=44)


def _read_optional_parquet(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None
