"""Base class and helpers for starting, running and resuming streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerscore.session import set_defaults

# Arbitrarily late rows are accepted, so state never expires and must be stored on disk rather than on the
# heap. These defaults apply unless the session overrides them.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoints and tables in ``folder``.

    Spark replays an interrupted micro-batch. Every table tracks its committed batches and
    skips replays, so each input row takes effect exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval`` (e.g. "1 minute"), or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A query captures its config at start, so the session config can be restored immediately.
        temporary_keys = set_defaults(self.spark, _STATE_STORE_DEFAULTS)
        try:
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(stream).items()
            ]
        finally:
            for key in temporary_keys:
                self.spark.conf.unset(key)

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the job, await termination and return its result. If any query fails, all are stopped."""
        queries = self.start(stream, interval)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.result()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and a label that sorts in batch order."""
    return stream.writeStream.outputMode(mode).foreachBatch(
        lambda df, batch_id: process_batch(df, f"batch{batch_id:010d}")
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch, and unpersist it on exit."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
