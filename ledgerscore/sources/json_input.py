"""Readers for JSON transactions, stored either as one array per file or as JSON Lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from ledgerscore.errors import InputError
from ledgerscore.functions.literals import string
from ledgerscore.functions.records import (
    RECORD_SCHEMA,
    REQUIRED_FIELDS,
    STRICT_JSON,
    WALLET_KEYS,
    event_columns,
)
from ledgerscore.sources.filesystem import Storage
from ledgerscore.sources.workspace import new_scratch_path

# A JSON array is parsed by a single task, which needs several times the array's size in memory.
MAX_ARRAY_BYTES = 512 << 20


def is_parquet(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than JSON files."""
    return str(path).rstrip("/").endswith(".parquet")


def read_json_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_id``, ``file_name`` and ``json_text`` from a Parquet table with one row per JSON file."""
    archive = spark.read.parquet(str(path)).selectExpr(
        "file_id", "file_name", "json_text"
    )
    return _ensure_parallelism(archive, "file_id")


def read_json_files(
    spark: SparkSession, path: str, max_bytes: int = MAX_ARRAY_BYTES
) -> DataFrame:
    """Read a JSON file, folder or glob into the same columns as ``read_json_archive``.

    A file larger than ``max_bytes`` raises ``InputError`` instead of being skipped or reported as malformed.
    """
    raw_df, file_name_expr = _load_all_files(
        spark, spark.read.format("binaryFile"), path
    )
    file_sizes = raw_df.selectExpr(
        f"{file_name_expr('_metadata.file_path')} AS file_name", "length"
    )
    if oversized := file_sizes.filter(f"length > {max_bytes}").first():
        raise InputError(
            f"{oversized.file_name} has over {max_bytes} bytes; hand it in as JSON Lines"
        )
    # Spark lists empty files but never reads them, and they must be reported like any other invalid file.
    listing_path = new_scratch_path(spark)
    Storage(spark, listing_path).write_listing(listing_path, raw_df)
    listing_df = spark.read.text(listing_path).selectExpr(
        f"{file_name_expr('value')} AS file_name", "'' AS json_text"
    )
    file_contents = raw_df.selectExpr(
        f"{file_name_expr('_metadata.file_path')} AS file_name",
        "try_validate_utf8(string(content)) AS json_text",
    )
    files = file_contents.unionByName(
        listing_df.join(file_sizes, "file_name", "left_anti")
    )
    return files.selectExpr("xxhash64(file_name) AS file_id", "file_name", "json_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_id``, ``file_name`` and ``line_text`` for each line at ``path``. Files of any size are splittable.

    A ``.parquet`` path is read as a table with one row per line, using the file ID as the file name.
    """
    if is_parquet(path):
        lines = spark.read.parquet(str(path)).selectExpr(
            "file_id", "string(file_id) AS file_name", "line_text"
        )
        return _ensure_parallelism(lines, "line_text")
    raw_df, file_name_expr = _load_all_files(spark, spark.read.format("text"), path)
    lines = raw_df.selectExpr(
        f"{file_name_expr('_metadata.file_path')} AS file_name", "value AS line_text"
    )
    return lines.selectExpr("xxhash64(file_name) AS file_id", "*")


def read_json_lines(
    spark: SparkSession, path: str, wallet_key: str | None = None
) -> DataFrame:
    """Read events from JSON Lines files, which are splittable at any size. A malformed line fails the job.

    All files are treated as one log with the same wallet key. Pass ``wallet_key`` to skip the scan that infers it.
    """
    reader = (
        spark.read.format("json")
        .schema(RECORD_SCHEMA)
        .options(mode="FAILFAST", **STRICT_JSON)
    )
    df, _ = _load_all_files(spark, reader, path)
    if wallet_key is None:
        counts = df.selectExpr(
            *(f"count(`{key}`) AS `{key}`" for key in df.columns), "count(*) AS lines"
        ).first()
        wallet_key = next((key for key in WALLET_KEYS if counts[key]), WALLET_KEYS[0])
        missing = [key for key in (wallet_key, *REQUIRED_FIELDS) if not counts[key]]
        if counts.lines and missing:
            raise InputError(f"no record in {path} has {' or '.join(missing)}")
    return df.selectExpr("struct(*) AS record").selectExpr(
        *event_columns(f"record.`{wallet_key}`")
    )


def _ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition if needed to use every core. JSON compresses well, so even a small table can be slow to parse."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, partition_key)
    )


def _load_all_files(
    spark: SparkSession, reader: DataFrameReader, path: str
) -> tuple[DataFrame, Callable[[str], str]]:
    """Return a DataFrame of all files at a path, and a builder for the SQL that maps a file URI to its original name.

    Spark's readers skip names that start with ``_`` or ``.``, so those files are read from staged copies
    whose paths mirror the originals with a prefix on each segment.
    """
    source_storage = Storage(spark, str(path))
    staging_dir = new_scratch_path(spark)
    scratch = Storage(spark, staging_dir)
    scratch.make_folder(staging_dir)
    for file_uri in source_storage.hidden_files(str(path)):
        scratch.copy_file(
            source_storage,
            file_uri,
            staging_dir + f"/{file_uri.replace(':', '', 1)}".replace("/", "/x"),
        )
    staging_marker = string(f"{staging_dir.rpartition('/')[2]}/x")

    def file_name_expr(uri_col: str) -> str:
        decoded = f"replace(url_decode(replace({uri_col}, '+', '%2B')), ':///', ':/')"
        original = f"regexp_replace(replace(substring_index({decoded}, {staging_marker}, -1), '/x', '/'), '^[^/]*', '$0:')"
        return f"IF(contains({uri_col}, {staging_marker}), {original}, {decoded})"

    return (
        reader.load([str(path), staging_dir], recursiveFileLookup=True),
        file_name_expr,
    )
