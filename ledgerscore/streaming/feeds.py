"""Streaming sources for input tables."""

from __future__ import annotations

import math
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.sources.filesystem import Storage
from ledgerscore.sources.tables import SCHEMAS, get_table_path

MAX_BATCH_BYTES = 4 << 30

# Even a small backlog is split into this many micro-batches, of a few files each.
_BACKLOG_BATCHES, _FILES_PER_BATCH = 3, 4


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_folder: str,
    is_live: bool = False,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a table with its declared schema, in batches of at most ``max_batch_bytes`` or a single file.

    A directory is monitored in place, so files added later are picked up. Spark cannot split a file across
    micro-batches, so a single-file table is copied into ``job_folder`` as smaller files. If the source file has
    changed on a later start, its new rows are appended to that copy.
    """
    path = get_table_path(data_dir, table)
    if not Storage(spark, path).is_folder(path):
        path = _sync_split_copy(spark, path, SCHEMAS[table], f"{job_folder}/feed")
    if not is_live:
        target_batch_bytes = Storage(spark, path).size(path) / (
            _BACKLOG_BATCHES - 1 / _FILES_PER_BATCH
        )
        max_batch_bytes = min(max_batch_bytes, math.floor(target_batch_bytes) + 1)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(path, recursiveFileLookup=True)


def _sync_split_copy(spark: SparkSession, path: str, schema: str, folder: str) -> str:
    """Incrementally sync the split copy of a file, with one subfolder per observed version of the source."""
    source = Storage(spark, path)
    target = Storage(spark, folder)
    version = source.stamp(path)
    synced_versions = [
        name for name in target.names(folder) if not name.startswith("_")
    ]
    if version not in synced_versions:
        df = spark.read.schema(schema).parquet(path)
        num_files = _FILES_PER_BATCH * max(
            _BACKLOG_BATCHES, math.ceil(source.size(path) / MAX_BATCH_BYTES)
        )
        rows_per_file = math.ceil(df.count() / num_files)
        if synced_versions:
            df = df.exceptAll(
                spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
            )
        staging_path = f"{folder}/_{uuid4().hex}"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_path)
        target.rename(staging_path, f"{folder}/{version}")
    return folder
