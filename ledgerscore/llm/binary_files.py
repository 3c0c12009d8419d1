"""Range reads and streaming writes of binary files, which Spark's built-in readers and writers do not support.

Tasks use Arrow filesystems, so on a cluster the executors must be able to access the storage through Arrow.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerscore.sources.filesystem import resolve_arrow_path


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the files at a path or glob.

    As is standard in Spark, empty files and names that start with ``_`` or ``.`` are skipped.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "length")
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, resolved_path = resolve_arrow_path(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or repeated tasks never expose partial output."""
    filesystem, resolved_path = resolve_arrow_path(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/_{uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, resolved_path)
