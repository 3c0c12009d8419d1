"""Read and write JSON objects that map wallets to scores, with one entry per line in ascending wallet order.

Entries are range-partitioned, sorted and written in parallel, so no object has to be held or sorted on one node.
An object's part files are then streamed into a single file, which is renamed into place once complete.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerscore.functions.literals import aliased_columns
from ledgerscore.functions.windows import over
from ledgerscore.operators.joins import broadcast_if_small
from ledgerscore.sources.filesystem import Storage, resolve_arrow_path
from ledgerscore.sources.tables import create_local_df
from ledgerscore.sources.versioned import VersionedFolder
from ledgerscore.sources.workspace import materialize, new_scratch_path
from ledgerscore.vocabulary import WALLET

SCORE_SCHEMA = f"{WALLET} STRING, credit_score INT"
ENTRY_SCHEMA = f"object_name STRING, {SCORE_SCHEMA}, key_position BIGINT"

_OPENING = "{\n"
_SEPARATOR = ",\n"
_CLOSING = "\n}"
_ENTRY_EXPR = (
    f"concat('    ', btrim(to_json(array({WALLET})), '[]'), ': ', string(credit_score))"
)
_COPY_BUFFER_BYTES = 1 << 20


def write_score_object(scores: DataFrame, path: str) -> bool:
    """Write all scores to ``path`` as one JSON object. If there are none, skip the file and return False."""
    spark = scores.sparkSession
    folder = new_scratch_path(spark)
    scores.select(WALLET, "credit_score").sort(WALLET).selectExpr(
        _ENTRY_EXPR
    ).write.text(folder, lineSep=_SEPARATOR)
    scratch = Storage(spark, folder)
    part_names = [name for name in scratch.names(folder) if name.startswith("part-")]
    paths = [
        f"{folder}/{name}"
        for name in sorted(
            part_names, key=lambda name: (int(name.split("-")[1]), len(name))
        )
    ]
    parts = [
        (part_path, size - len(_SEPARATOR))
        for part_path in paths
        if (size := scratch.size(part_path))
    ]
    if parts:
        Storage(spark, str(path)).join_files(
            str(path), scratch, parts, _OPENING, _SEPARATOR, _CLOSING
        )
    return bool(parts)


def read_scores(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """Read wallets, scores and any extra ``columns`` from a file or folder written by this module."""
    key_expr = "array_join(slice(fields, 1, size(fields) - 1), ': ')"
    lines = spark.read.text(str(path), lineSep="\n").filter("value NOT IN ('{', '}')")
    return lines.selectExpr("split(value, ': ') AS fields", *columns).selectExpr(
        f"from_json(concat('[', {key_expr}, ']'), 'ARRAY<STRING>', map('mode', 'FAILFAST'))[0] AS {WALLET}",
        "int(btrim(element_at(fields, -1), ',')) AS credit_score",
        "* EXCEPT (fields)",
    )


class ScoreExport(VersionedFolder):
    """A folder of JSON score objects. Each export creates a new version, so it never contains stale files.

    Tasks write the files directly through Arrow, because Spark's writer would need a folder per object.
    """

    def write(self, scores: DataFrame, object_name_expr: str) -> str | None:
        """Write one ``<name>.json`` file per distinct value of ``object_name_expr`` and return the output folder.

        ``scores`` is scanned several times, so pass a materialized table. If it is empty, no score files are
        written and None is returned, but any previous export is still superseded.
        """
        if scores.isEmpty():
            if self.exists():
                self.commit(self.reserve(), has_scores=False)
            return None
        version = self.reserve()
        staging_dir = f"{version.path}/_drafts"
        self.storage.make_folder(staging_dir)
        folder = self.storage.qualify(version.path)
        entries = scores.selectExpr(
            f"{object_name_expr} AS name", WALLET, "credit_score"
        ).sort("name", WALLET)
        lines = entries.selectExpr(
            "name", f"concat('{_SEPARATOR}', {_ENTRY_EXPR}) AS line"
        )
        parts_by_object = defaultdict(list)
        staged_df = lines.mapInArrow(
            lambda batches: _write_files(batches, folder),
            "name STRING, draft STRING, size BIGINT",
        )
        for name, part_name, size in staged_df.collect():
            parts_by_object[name].append((part_name, size))
        objects = list(parts_by_object.items())
        indices_df = self.spark.range(len(objects))
        indices_df.mapInArrow(
            lambda batches: _join_files(batches, objects, folder), indices_df.schema
        ).collect()
        self.storage.remove_folder(staging_dir)
        self.commit(version, has_scores=True)
        return version.path

    def read(self) -> DataFrame:
        """Read the entries of the latest export, each with its 1-based key position within its object."""
        if not (self.versions and self.details(self.versions[-1])["has_scores"]):
            return create_local_df(self.spark, [], ENTRY_SCHEMA)
        position_cols = (
            "_metadata.file_name",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS place",
        )
        entries = materialize(
            read_scores(self.spark, self.versions[-1].path, *position_cols)
        )
        join_keys = ["file_name", "file_block_start"]
        blocks = entries.groupBy(*join_keys).agg(
            *aliased_columns(entries="count(*)", last_place="max(place)")
        )
        offsets = blocks.selectExpr(
            *join_keys,
            f"sum(entries) {over(join_keys[:1], join_keys[1])} - last_place AS shift",
        )
        return entries.join(broadcast_if_small(offsets), join_keys).selectExpr(
            "left(file_name, length(file_name) - 5) AS object_name",
            WALLET,
            "credit_score",
            "place + shift AS key_position",
        )


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write each object in a sorted partition to a staging file, and move the complete ones to their final paths.

    The first and last objects may span partition boundaries, so they stay staged and are yielded for concatenation.
    """
    filesystem, root = resolve_arrow_path(folder)
    boundary_parts = []
    for name, chunks in groupby(_iter_object_chunks(batches), itemgetter(0)):
        if len(boundary_parts) == 2:
            completed_name, part_name, _ = boundary_parts.pop()
            filesystem.move(
                f"{root}/_drafts/{part_name}", f"{root}/{completed_name}.json"
            )
        part_name, size = uuid4().hex, 0
        with filesystem.open_output_stream(f"{root}/_drafts/{part_name}") as stream:
            stream.write(_OPENING.encode())
            for _, chunk in chunks:
                size += stream.write(chunk if size else chunk[len(_SEPARATOR) :])
            stream.write(_CLOSING.encode())
        boundary_parts.append((name, part_name, size))
    if boundary_parts:
        yield pa.record_batch(list(zip(*boundary_parts)), ["name", "draft", "size"])


def _join_files(
    batches: Iterable[pa.RecordBatch],
    objects: Sequence[tuple[str, Sequence[tuple[str, int]]]],
    folder: str,
) -> Iterator[pa.RecordBatch]:
    """Concatenate staged parts into one file per object. ``batches`` holds the indices into ``objects``.

    The staged parts are not modified, so the task is safe to retry.
    """
    filesystem, root = resolve_arrow_path(folder)
    for batch in batches:
        for name, parts in (objects[index] for index in batch["id"].to_pylist()):
            temp_path = f"{root}/_drafts/{uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as stream:
                for part_index, (part_name, size) in enumerate(parts):
                    stream.write((_SEPARATOR if part_index else _OPENING).encode())
                    with filesystem.open_input_file(
                        f"{root}/_drafts/{part_name}"
                    ) as part:
                        for start in range(0, size, _COPY_BUFFER_BYTES):
                            stream.write(
                                part.read_at(
                                    min(size - start, _COPY_BUFFER_BYTES),
                                    len(_OPENING) + start,
                                )
                            )
                stream.write(_CLOSING.encode())
            filesystem.move(temp_path, f"{root}/{name}.json")
        yield batch


def _iter_object_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the object name and bytes for each run of consecutive lines from the same object."""
    for batch in batches:
        lines = batch["line"].cast(pa.large_string())
        names = pc.run_end_encode(batch["name"])
        _, offsets, data = lines.buffers()
        run_offsets = np.frombuffer(offsets, np.int64)[lines.offset :][
            [0, *names.run_ends.to_pylist()]
        ]
        yield from zip(
            names.values.to_pylist(),
            (data[start:end] for start, end in zip(run_offsets, run_offsets[1:])),
        )
