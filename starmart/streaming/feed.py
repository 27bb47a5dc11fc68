"""Parquet file stream source, with sinks that write each micro-batch exactly once."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.runtime import SHUFFLE_PARTITIONS, session_settings, get_parallelism
from starmart.schema import Table
from starmart.sources.parquet import table_path, nan_to_null
from starmart.sources.store import TableStore

LAST_BATCH = "last_batch"

# State grows with the input, so store it on executor disks rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A directory or glob pattern that is monitored for new Parquet files.

    Without a trigger ``interval`` such as '1 minute', a job processes the available files and stops.
    """

    path: str
    interval: str | None = None
    files_per_batch: int = 10_000

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        return nan_to_null(reader.schema(table.schema).parquet(self.path))

    def append_rows(
        self, stream: DataFrame, output_dir: str, table: Table, *partition_by: str
    ) -> StreamingQuery:
        """Start a query that appends to a Parquet table readable with ``read_table``."""
        writer = stream.select(*table.columns).writeStream.partitionBy(*partition_by)
        writer = writer.format("parquet").option("path", table_path(output_dir, table))
        return self._start(stream.sparkSession, writer, output_dir)

    def publish_batches(
        self,
        stream: DataFrame,
        store: TableStore,
        write_batch: Callable[[DataFrame], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` on each micro-batch, then publishes the store.

        The batch ID is published with the changes, which makes the write idempotent. On restart,
        Spark replays the in-flight batch; if it was already published, it is not applied again.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= store.marks.get(LAST_BATCH, -1):
                # The batch must still run so that upstream stateful operators commit their state.
                batch_df.write.format("noop").mode("append").save()
                return
            write_batch(batch_df)
            store.marks[LAST_BATCH] = batch_id
            store.publish()

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self._start(store.spark, writer, store.root)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, output_dir: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_settings(
            spark,
            ROCKSDB_STATE_STORE_CONF
            | {SHUFFLE_PARTITIONS: str(get_parallelism(spark))},
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{output_dir}/_stream"
            )


def pre_deduplicate(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key within each Arrow record batch, ahead of ``dropDuplicates``.

    Streaming ``dropDuplicates`` shuffles all its input. This map-side pass limits skew: a hot key
    is shuffled only once per record batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            yield batch.take(np.unique(key_codes, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema)
