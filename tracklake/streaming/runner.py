"""Start streaming queries and read their output.

Each query stores its checkpoint inside its output folder to keep the two in sync. Without an
``interval``, it processes the available data and stops. With one, such as ``"30 seconds"``, it runs
until it is stopped.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tracklake.scratch import working_scope
from tracklake.session import default_settings
from tracklake.sources.batches import format_batch_name, publish_once, read_batches
from tracklake.sources.keyed_table import KeyedTable
from tracklake.sources.parquet import read_committed

Reader = Callable[[], DataFrame]

# Rows may arrive arbitrarily late, so state never expires. RocksDB keeps it off-heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# PySpark initializes foreachBatch callbacks on first use, which is not thread-safe.
_callback_lock = Lock()


class Running:
    """A handle to a job's streaming queries. Call ``read`` to get the output written so far."""

    def __init__(self, query: StreamingQuery, read: Reader, on_stop: ExitStack):
        self.queries = [query]
        self.read = read
        self._on_stop = on_stop
        on_stop.callback(query.stop)

    def __enter__(self) -> "Running":
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    def alongside(self, other: "Running") -> "Running":
        """Attach ``other`` so that it is awaited and stopped together with this job."""
        self.queries += other.queries
        self._on_stop.callback(other.stop)
        return self

    def wait(self) -> None:
        """Wait for the queries to terminate. If one fails, stop them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and read their output."""
        self.wait()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job resumes from their checkpoints."""
        self._on_stop.close()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    read: Reader,
    out: str,
    interval: str | None,
) -> Running:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # Limit file listing parallelism, or Spark would launch one task per file in a batch.
    listing_tasks = str(spark.sparkContext.defaultParallelism)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks
    }
    with ExitStack() as stack:
        stack.enter_context(
            default_settings(spark, {**_STATE_STORE_CONF, **listing_conf})
        )
        query = writer.trigger(**trigger).start(checkpointLocation=f"{out}/_checkpoint")
        return Running(query, read, stack.pop_all())


def append_parquet(
    stream: DataFrame, out: str, interval: str | None, partition_by: Sequence[str] = ()
) -> Running:
    """Append a stream to a Parquet folder, exactly once."""

    def read() -> DataFrame:
        return read_committed(stream.sparkSession, out, stream.schema).select(
            stream.columns
        )

    writer = (
        stream.writeStream.format("parquet")
        .option("path", out)
        .partitionBy(*partition_by)
    )
    return _start_query(stream.sparkSession, writer, read, out, interval)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    read: Reader,
    out: str,
    interval: str | None,
    mode: str = "append",
) -> Running:
    """Call ``handler`` with each batch and its id. The last batch may be replayed on restart."""

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with working_scope():
            handler(batch, batch_id)

    with _callback_lock:
        writer = stream.writeStream.outputMode(mode).foreachBatch(handle_with_cleanup)
    return _start_query(stream.sparkSession, writer, read, out, interval)


def append_batches(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: StructType,
    out: str,
    interval: str | None,
) -> Running:
    """Apply ``transform`` to each batch and publish it to a subfolder of ``out``, exactly once."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish_once(transform(batch), out, format_batch_name(batch_id))

    read = partial(read_batches, stream.sparkSession, out, schema)
    return for_each_batch(stream, publish_batch, read, out, interval)


def start_layers(
    layers: Sequence[Sequence[Callable[[str | None], Running]]], interval: str | None
) -> Running:
    """Start layers of streaming jobs, where each layer reads the previous layer's output.

    With an ``interval``, all layers run concurrently. Otherwise, each finishes before the next
    starts, so all data reaches the last stream. The returned handle reads that stream's output.
    """
    running_jobs = []
    with ExitStack() as on_failure:
        for layer in layers:
            while running_jobs and not interval:
                running_jobs.pop().wait()
            running_jobs += [
                on_failure.enter_context(start(interval)) for start in layer
            ]
        on_failure.pop_all()
    return reduce(Running.alongside, reversed(running_jobs))


def upsert_aggregate(
    aggregate: DataFrame, key_columns: Sequence[str], out: str, interval: str | None
) -> Running:
    """Upsert a streaming aggregate into a table. Each batch writes only the changed groups."""
    table = KeyedTable(aggregate.sparkSession, out, key_columns, aggregate.schema)

    def merge_batch(updates: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A batch must be fully consumed for its state to be committed.
            updates.write.save(format="noop", mode="append")
        else:
            table.merge(batch_id, updates)

    return for_each_batch(aggregate, merge_batch, table.read, out, interval, "update")
