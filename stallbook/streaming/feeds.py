"""Shared streaming utilities: file sources, deduplication and idempotent micro-batch writes."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.rows import fingerprint
from stallbook.model import TableSpec
from stallbook.session import settings, shuffle_partitions
from stallbook.storage.scratch import scratch_scope, stage

BatchWriter = Callable[[DataFrame, str], None]

# State never expires here, so keep it in RocksDB instead of on the heap and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feeds:
    """Input, output and trigger settings for a streaming job.

    Attributes:
        inbox: Input root with one folder per table, into which complete Parquet files or folders of them are moved.
        output_dir: Output root for the job's tables and checkpoints.
        files_per_batch: Maximum number of files per table in a micro-batch; ``None`` reads all available files.
        interval: Trigger interval, such as ``"5 minutes"``; ``None`` processes the available data and stops.
        state_partitions: Number of state store partitions; ``None`` uses the session's shuffle partitions.
            It is fixed when the job first starts, and each partition adds state store overhead to every batch.
        batches: Number of micro-batches written by each query started from this config.
    """

    spark: SparkSession
    inbox: str
    output_dir: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None
    batches: Counter[str] = field(default_factory=Counter, init=False, compare=False)

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read the table's files as a stream with its declared schema."""
        reader = self.spark.readStream.schema(spec.schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.inbox}/{spec.name}")

    def start(
        self,
        query_name: str,
        stream_df: DataFrame,
        batch_writer: BatchWriter,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_writer`` with each micro-batch and its name. Names sort in batch order.

        After a failure the last batch is replayed under the same name, so ``batch_writer`` must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Staging runs the stateful operators only once and moves downstream work to a session with AQE enabled.
            with scratch_scope():
                batch_writer(
                    stage(batch_df, read_with=self.spark),
                    f"{query_name}-{batch_id:010d}",
                )
            self.batches[query_name] += 1

        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{self.output_dir}/checkpoints/{query_name}"
        )
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        num_partitions = self.state_partitions or shuffle_partitions(self.spark)
        with settings(
            self.spark,
            {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            return writer.foreachBatch(process_batch).start()


def deduplicate_stream(
    stream_df: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on all columns across the stream's entire history, then select the ``keep`` columns if given.

    The state stores fingerprints rather than full rows. Spark shuffles all duplicates of a row to one task without
    partial aggregation, so a first pass salted with the input partition id spreads them out to avoid skew.
    """
    dedup_keys = (
        fingerprint(stream_df.columns).alias("_row"),
        F.spark_partition_id().alias("_reader"),
    )
    keyed_df = stream_df.select(*(keep or stream_df.columns), *dedup_keys)
    return (
        keyed_df.dropDuplicates(["_row", "_reader"])
        .dropDuplicates(["_row"])
        .drop("_row", "_reader")
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
