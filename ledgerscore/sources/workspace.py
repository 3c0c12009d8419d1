"""Scratch and output folders under the cluster's shared checkpoint directory."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.sources.filesystem import Storage

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerscore-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return the job's output folder: ``output_dir`` if given, otherwise a new path under the shared folder."""
    folder = (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex}"
    )
    logger.info("%s writes to %s", job_name, folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path for intermediate data, deleted when its ``scratch_scope`` or the application ends."""
    return f"{_scope_folder.get() or _get_scratch_root(spark, get_shared_folder(spark))}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data this thread wrote inside the block. Results must be written before then."""
    folder = new_scratch_path(spark)
    storage = Storage(spark, folder)
    storage.make_folder(folder)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        storage.remove_folder(folder)


@lru_cache(maxsize=16)
def _get_scratch_root(spark: SparkSession, parent: str) -> str:
    root = f"{parent}/scratch-{uuid4().hex}"
    Storage(spark, root).make_temporary_folder(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a shared scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss and gives downstream query plans accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
