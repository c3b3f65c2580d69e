"""Read extracts as streams and pass their micro-batches to a job."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duebook.session import with_setting
from duebook.sources.schemas import Table
from duebook.sources.stored import StoredTable
from duebook.sources.workspace import (
    escape_glob,
    find_paths,
    make_unique_path,
    scratch_scope,
)

# Use RocksDB because change feed streams keep every change ID in state, which would outgrow the heap.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A streaming query copies the session config on startup, so queries must start one at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    A micro-batch reads at most ``files_per_batch`` files per table. If ``every`` is set, e.g. to
    ``"1 minute"``, the job polls for new files; otherwise it stops after processing available data.
    """

    files_per_batch: int = 10_000
    every: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """Manages the source directory, stored tables and checkpoint of a streaming job."""

    def __init__(
        self, spark: SparkSession, source: str, target: str | None, pace: Pace
    ):
        self._spark = spark
        self._source = source
        self._target = target or make_unique_path(spark, "stream")
        self._pace = pace

    def stored(self, table: Table) -> StoredTable:
        """Return the stored table for ``table`` in this job's target directory."""
        return StoredTable(self._spark, self._target, table)

    def read(self, table: Table) -> DataFrame:
        """Read an extract as a streaming DataFrame with its declared schema."""
        name = f"{table.name}.parquet"
        if not find_paths(self._spark, self._source, name):
            raise FileNotFoundError(f"{self._source} holds no {name}")
        # Use a glob so the path can be either a single file or a directory.
        path = f"{escape_glob(self._source)}/{{{name}}}"
        reader = self._spark.readStream.option(
            "maxFilesPerTrigger", self._pace.files_per_batch
        )
        return reader.option("maxFileAge", "36500d").schema(table.schema).parquet(path)

    def maintain(self, table: Table, aggregate_df: DataFrame) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation into ``table`` and return its contents.

        Replayed batches are written again: the upsert is idempotent, and Spark commits a batch's
        state only if its rows are consumed.
        """
        stored_table = self.stored(table)
        self.run(
            aggregate_df,
            lambda updates_df, _: stored_table.upsert(updates_df),
            "update",
        )
        return stored_table.read()

    def run(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``batch_handler`` with each micro-batch and an idempotency tag for its writes.

        On restart, Spark replays the last batch with the same rows and the same tag. Tables that
        already have the tag skip the write, and the others apply it.

        Filter rows and prune columns on ``stream_df`` itself: operations in ``batch_handler`` are
        not pushed down to the file scan.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                batch_handler(batch_df, f"batch{batch_id}")

        interval = self._pace.every
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self._target}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(handle_batch)
        )
        with _start_lock, with_setting(
            self._spark, STATE_STORE_SETTING, ROCKSDB_STATE_STORE_PROVIDER
        ):
            query = writer.start()
        query.awaitTermination()
