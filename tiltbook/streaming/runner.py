"""Start streaming queries that either process the available input and stop, or run on a trigger interval."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiltbook.execution import (
    SHUFFLE_PARTITIONS,
    cached,
    session_defaults,
    session_settings,
    get_shuffle_partitions,
)
from tiltbook.sources.files import Folder

BatchHandler = Callable[[DataFrame, int], None]

# How long a running query keeps a staged file in its sink's commit log.
_STAGING_RETENTION = "6h"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
# Query defaults, applied unless the session overrides them.
_DEFAULTS = {
    # Catching up keeps every window of the backlog in state at once, which may not fit in the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Session windows shuffle by symbol alone. Merging them before the shuffle reduces skew from hot symbols.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On a local filesystem, Spark's default checkpoint file manager spawns several processes per rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Runner:
    """Starts a job's queries with a shared checkpoint root and trigger configuration.

    Without an ``interval``, each query processes the available input and terminates before it is
    returned. With one, such as ``"1 second"``, it is returned while still running.

    Already written batches are detected by batch id, and a new checkpoint restarts ids at 0. A query without
    a checkpoint therefore refuses to append to a non-empty table, where it would skip batches.
    """

    checkpoint: str
    interval: str | None = None
    waits: bool = True

    def chain(
        self, *steps: Callable[["Runner"], list[StreamingQuery]]
    ) -> list[StreamingQuery]:
        """Run ``steps`` whose queries read the staged output of earlier steps.

        Steps first process their backlog sequentially, with each step's queries running concurrently, and only then
        switch to the trigger interval, if any. No query starts behind its upstream, however long the job was stopped.
        """
        queries = []
        for step in steps:
            queries += step(replace(self, interval=None, waits=False))
            for query in queries:
                query.awaitTermination()
        return (
            [query for step in steps for query in step(self)]
            if self.interval
            else queries
        )

    def slowed_to(self, interval: str) -> "Runner":
        """Return a copy with the given trigger interval. Has no effect on a runner without an interval."""
        return replace(self, interval=self.interval and interval)

    def hand_over(
        self, stream: DataFrame, name: str, path: str, partition_by: str
    ) -> StreamingQuery:
        """Append a stream to a Parquet staging table. Downstream queries see complete batches through its commit log.

        Empty batches write no files. A running query expires old log entries to keep the log cheap to read.
        """
        self._check_tables(stream.sparkSession, name, [path, f"{path}/_spark_metadata"])
        options = {"path": path} | (
            {"retention": _STAGING_RETENTION} if self.interval else {}
        )
        writer = (
            stream.writeStream.format("parquet")
            .options(**options)
            .partitionBy(partition_by)
        )
        return self._start(stream.sparkSession, writer, name)

    def to_table(
        self, stream: DataFrame, name: str, path: str, file_format: str = "parquet"
    ) -> StreamingQuery:
        """Append a stream to a table with exactly-once semantics."""
        self._check_tables(stream.sparkSession, name, [path, f"{path}/_spark_metadata"])
        return self._start(
            stream.sparkSession,
            stream.writeStream.format(file_format).option("path", path),
            name,
        )

    def each_batch(
        self,
        stream: DataFrame,
        name: str,
        handler: BatchHandler,
        output_paths: Sequence[str] = (),
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and its id. A batch may be redelivered after a failure."""
        self._check_tables(stream.sparkSession, name, output_paths)
        return self._start(
            stream.sparkSession, stream.writeStream.foreachBatch(handler), name
        )

    def each_result(
        self,
        stream: DataFrame,
        name: str,
        handler: BatchHandler,
        output_paths: Sequence[str] = (),
    ) -> StreamingQuery:
        """Run ``each_batch`` on a stream of closed windows, caching each batch and skipping empty ones."""
        # A stateful stream disables adaptive execution, but the handler's jobs are plain batch jobs.
        aqe_settings = {
            _AQE_ENABLED_KEY: stream.sparkSession.conf.get(_AQE_ENABLED_KEY)
        }

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Spark fails to cache a batch with the sort order it inherits from the aggregate.
            with cached(
                batch.sortWithinPartitions("window_start", "symbol")
            ) as windows:
                # count() evaluates every partition, which a stateful batch requires even if no window closes.
                if windows.count():
                    with session_settings(batch.sparkSession, aqe_settings):
                        handler(windows, batch_id)

        return self.each_batch(stream, name, process_batch, output_paths)

    def _check_tables(
        self, spark: SparkSession, name: str, output_paths: Sequence[str]
    ) -> None:
        if not Folder(spark, f"{self.checkpoint}/{name}/offsets").has_data():
            for path in output_paths:
                if Folder(spark, path).has_data():
                    raise ValueError(
                        f"{path} was not written under {self.checkpoint}; choose a new output folder"
                    )

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = _DEFAULTS | {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))}
        if Folder(spark, self.checkpoint).is_local:
            settings |= _LOCAL_DISK_DEFAULTS
        # A query clones its session on start, so the caller's settings can be restored right after.
        with session_defaults(spark, settings):
            query = (
                writer.option("checkpointLocation", f"{self.checkpoint}/{name}")
                .trigger(**trigger_options)
                .start()
            )
        if self.waits and not self.interval:
            query.awaitTermination()
        return query
