"""Versioned output tables with atomic commits on plain Parquet.

Each write goes to a new subfolder and becomes visible once its commit file appears in ``_commits``. A failed
write therefore leaves the last committed version readable, writes with a batch label are idempotent, and
nothing is ever overwritten. A table supports one writer at a time. Subfolders older than the latest ``full``
snapshot are no longer read; those from previous runs are left to the storage retention policy.
"""

from __future__ import annotations

import json
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerscore.sources.filesystem import Storage

logger = logging.getLogger(__name__)

FULL, DELTA = "full", "delta"

# Optional boolean column on upserted rows: true deletes the row's key from the table.
TOMBSTONE_COLUMN = "is_removed"

_VERSION_NAME_PATTERN = re.compile(r"\d{8}-(full|delta)-(?:(.+)-)?[0-9a-f]{8}")


class Version(NamedTuple):
    """A committed write: either a ``full`` snapshot or a ``delta`` on top of earlier versions."""

    name: str
    path: str
    kind: str
    batch: str | None


class VersionedFolder:
    """A folder whose content is published in numbered versions.

    An instance sees the versions committed before it was created, plus its own commits.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.storage = Storage(spark, self.path)
        matches = filter(
            None,
            map(
                _VERSION_NAME_PATTERN.fullmatch,
                self.storage.names(f"{self.path}/_commits"),
            ),
        )
        self.versions = [
            Version(match[0], f"{self.path}/{match[0]}", *match.groups())
            for match in matches
        ]

    def live_versions(self) -> list[Version]:
        """Return the versions that form the current state: the latest snapshot, if any, and subsequent deltas."""
        start = max(
            (
                index
                for index, version in enumerate(self.versions)
                if version.kind == FULL
            ),
            default=0,
        )
        return self.versions[start:]

    def exists(self) -> bool:
        return bool(self.versions)

    def finished_batches(self) -> set[str]:
        """Return the labels of all committed batches."""
        return {version.batch for version in self.versions if version.batch}

    def reserve(self, kind: str = FULL, batch: str | None = None) -> Version:
        """Allocate the next version, with a unique path that avoids collisions with earlier failed attempts."""
        if batch is not None and not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(
                f"a batch label may hold only letters, digits, '_', '.' and '-': {batch!r}"
            )
        name = "-".join(
            filter(
                None, [f"{len(self.versions) + 1:08d}", kind, batch, uuid4().hex[:8]]
            )
        )
        return Version(name, f"{self.path}/{name}", kind, batch)

    def commit(self, version: Version, **metadata: object) -> None:
        """Commit a reserved version once all of its files are written."""
        temp_path = f"{self.path}/_commits/draft-{version.name}"
        self.storage.write_text(temp_path, json.dumps(metadata))
        self.storage.rename(temp_path, f"{self.path}/_commits/{version.name}")
        self.versions.append(version)

    def details(self, version: Version) -> dict:
        """Return the commit metadata for a version."""
        return json.loads(
            self.storage.read_text(f"{self.path}/_commits/{version.name}")
        )


class Table(VersionedFolder):
    """A table that supports replace and append. A write with an already committed batch label is a no-op.

    If ``partition_by`` is set, the table is partitioned by that column, which must not contain nulls.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        super().__init__(spark, path)
        self.partition_by = partition_by

    def replace(
        self, rows: DataFrame, batch: str | None = None, **metadata: object
    ) -> None:
        self._write(rows, FULL, batch, **metadata)

    def append(
        self, rows: DataFrame, batch: str | None = None, **metadata: object
    ) -> None:
        self._write(rows, DELTA, batch, **metadata)

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, all other partitions are pruned."""
        return self._only(self._scan(*self._written_versions()), partitions)

    def read_last_write(self) -> DataFrame:
        """Read only the rows of the latest write, without scanning earlier versions."""
        return self._scan(self._written_versions()[-1])

    def _only(
        self, rows: DataFrame, partitions: Collection[object] | None
    ) -> DataFrame:
        return rows if partitions is None else rows.filter(self._is_among(partitions))

    def _is_among(self, partitions: Collection[object]) -> Column:
        return F.col(self.partition_by).cast("string").isin(*map(str, partitions))

    def _write(
        self, rows: DataFrame, kind: str, batch: str | None, **metadata: object
    ) -> None:
        if batch is not None and batch in self.finished_batches():
            return
        version = self.reserve(kind, batch)
        rows.write.parquet(version.path, partitionBy=self.partition_by)
        self.commit(version, schema=rows.schema.jsonValue(), **metadata)

    def _written_versions(self) -> list[Version]:
        versions = self.live_versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return versions

    def _scan(self, *versions: Version) -> DataFrame:
        schema = StructType.fromJson(self.details(versions[-1])["schema"])
        rows = self._load(versions, schema)
        return rows.select(*schema.names) if self.partition_by else rows

    def _load(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        # This option allows partition discovery across multiple root folders in a single scan.
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*(version.path for version in versions))


class PartitionedTable(Table):
    """A partitioned table that supports replacing individual partitions."""

    def replace_partitions(
        self,
        rows: DataFrame,
        values: Sequence[object],
        batch: str | None = None,
        observed: Observation | None = None,
    ) -> None:
        """Replace the partitions in ``values`` with the matching ``rows``, leaving other partitions unchanged.

        Metrics collected by ``observed`` during the write are stored in the commit metadata.
        """
        self._write(
            self._only(rows, values),
            DELTA,
            batch,
            replaced=list(map(str, values)),
            observed=observed,
        )

    def commit(
        self, version: Version, observed: Observation | None = None, **metadata: object
    ) -> None:
        super().commit(version, **metadata, **(observed.get if observed else {}))

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        by_stale_partitions = defaultdict(list)
        replaced_later = frozenset()
        for version in reversed(self._written_versions()):
            version_partitions = self.details(version).get("replaced", replaced_later)
            by_stale_partitions[replaced_later.intersection(version_partitions)].append(
                version
            )
            replaced_later = replaced_later.union(version_partitions)
        dfs = (
            self._scan(*versions).filter(~self._is_among(stale))
            for stale, versions in by_stale_partitions.items()
        )
        return self._only(reduce(DataFrame.unionByName, dfs), partitions)


class KeyedTable(Table):
    """A table with one row per key, updated through upserts.

    ``merge`` reduces the existing and incoming rows for a key to one; by default the latest row is kept. Small
    tables are copy-on-write: every upsert merges and rewrites them. Large tables are merge-on-read: each batch is
    stored as a delta and compacted only once deltas accumulate, so the cost of most upserts scales with the batch.

    Set ``is_backfill`` when the table is read only after the final upsert, as intermediate compactions would merge
    rows that the read merges anyway. Only the first upsert may then compact, unless ``max_deltas`` is reached.

    To bound disk usage in long-running streams, an instance deletes the versions it wrote once ``kept_rewrites``
    newer snapshots exist. Readers that started before a compaction must finish before then.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        rewrite_below_bytes: int = 4 << 20,
        max_deltas: int = 1000,
        kept_rewrites: int = 10,
        partition_by: str | None = None,
        is_backfill: bool = False,
    ) -> None:
        super().__init__(spark, path, partition_by)
        self.keys = list(keys)
        self.merge = merge
        self.rewrite_below_bytes = rewrite_below_bytes
        self.max_deltas = max_deltas
        self.kept_rewrites = kept_rewrites
        self.is_backfill = is_backfill
        self._oldest_own = len(self.versions)

    def upsert(
        self, rows: DataFrame, batch: str | None = None, **metadata: object
    ) -> None:
        """Insert or update rows, which must be unique by key."""
        versions = self.live_versions()
        if versions and not self._is_due_for_rewrite(versions):
            self.append(rows, batch, **metadata)
        else:
            self.replace(self.after(rows), batch, **metadata)

    def replace(
        self, rows: DataFrame, batch: str | None = None, **metadata: object
    ) -> None:
        super().replace(rows, batch, **metadata)
        self._remove_own_outdated_versions()

    def after(self, rows: DataFrame) -> DataFrame:
        """Return the result of upserting ``rows`` into the table, without writing it."""
        if not self.exists():
            return _drop_tombstones(rows)
        updates_df = rows.selectExpr("*", f"{len(self.versions) + 1} AS _layer")
        return self._merged(
            self._layers().unionByName(updates_df, allowMissingColumns=True)
        )

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the table or the given partitions, which must include every later version of the rows they contain."""
        if len(self._written_versions()) == 1:
            return super().read(partitions)
        return self._merged(self._only(self._layers(), partitions))

    def _write(
        self, rows: DataFrame, kind: str, batch: str | None, **metadata: object
    ) -> None:
        super()._write(
            rows.hint("rebalance", self.partition_by) if self.partition_by else rows,
            kind,
            batch,
            **metadata,
        )

    def _layers(self) -> DataFrame:
        """Read all live versions in a single scan, tagging each row with its version number."""
        versions = self._written_versions()
        schema = StructType.fromJson(self.details(versions[0])["schema"]).add(
            TOMBSTONE_COLUMN, "boolean"
        )
        version_number = F.regexp_extract(
            "_metadata.file_path", r".*/(\d{8})-(full|delta)-", 1
        )
        return self._load(versions, schema).select(
            *schema.names, version_number.cast("int").alias("_layer")
        )

    def _is_due_for_rewrite(self, versions: Sequence[Version]) -> bool:
        has_written = len(self.versions) > self._oldest_own
        if self.is_backfill and has_written:
            return len(versions) > self.max_deltas
        base_size, *delta_sizes = (
            self.storage.size(version.path) for version in versions
        )
        return (
            base_size < self.rewrite_below_bytes
            or len(delta_sizes) >= self.max_deltas
            or sum(delta_sizes) > 2 * base_size
        )

    def _remove_own_outdated_versions(self) -> None:
        owned_indices = range(self._oldest_own, len(self.versions))
        snapshot_indices = [
            index for index in owned_indices if self.versions[index].kind == FULL
        ]
        if len(snapshot_indices) >= self.kept_rewrites > 0:
            for version in self.versions[
                self._oldest_own : snapshot_indices[-self.kept_rewrites]
            ]:
                self.storage.remove_folder(version.path)
            self._oldest_own = snapshot_indices[-self.kept_rewrites]

    def _merged(self, versioned_df: DataFrame) -> DataFrame:
        if self.merge:
            return self.merge(versioned_df.drop("_layer", TOMBSTONE_COLUMN))
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _layer DESC) AS _age"
        return _drop_tombstones(
            versioned_df.selectExpr("*", row_number_expr)
            .filter("_age = 1")
            .drop("_layer", "_age")
        )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)
        if TOMBSTONE_COLUMN in rows.columns
        else rows
    )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and return a DataFrame that reads the new version."""
    table = Table(rows.sparkSession, path)
    table.replace(rows)
    logger.info("the Parquet files of %s are now in %s", path, table.versions[-1].path)
    return table.read()
