"""Write a stream to a table with checkpointing, so it can be stopped and resumed at any point.

Data can arrive months late and must still be processed, so these streams have no watermark by
default. Aggregations keep one state entry per key in RocksDB, on disk instead of the executor heap.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trialweave.session import session_settings
from trialweave.sinks.keyed import KeyedTable
from trialweave.sinks.retention import Retention
from trialweave.sources.tables import SCHEMAS

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Returns the stored rows in the same key ranges as the input rows, including superseded versions.
Lookup = Callable[[DataFrame], DataFrame]


def read_arrivals(
    spark: SparkSession, arrivals_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files in ``<arrivals_dir>/<table_name>`` using the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{arrivals_dir}/{table_name}"
    )


def _passthrough_batch(batch: DataFrame, stored: Lookup | None) -> DataFrame:
    return batch


@dataclass(frozen=True)
class PersistedStream:
    """A streaming query whose output table and checkpoint are stored under ``location``.

    With ``keys``, each micro-batch is upserted into a :class:`KeyedTable` using ``order``. Either
    ``rows`` is already aggregated by those keys, or ``prepare`` returns one row per key, given the
    micro-batch and a lookup into the table's previous version. ``prepare`` runs as a batch query,
    so adaptive query execution can split skewed partitions.

    Without ``keys``, each micro-batch is appended, partitioned by ``partition_by``. Writes are
    idempotent in both modes: a micro-batch replayed after a restart replaces its earlier attempt.
    """

    rows: DataFrame
    location: str
    keys: Sequence[str] = ()
    order: Sequence[str] = ()
    prepare: Callable[[DataFrame, Lookup | None], DataFrame] = _passthrough_batch
    partition_by: Sequence[str] = ()

    def start(
        self,
        *,
        every: str | None = None,
        state_partitions: int | None = None,
        retention: Retention | None = None,
    ) -> StreamingQuery:
        """Start the query. By default it processes all available data and then stops.

        Set ``every`` to a trigger interval such as ``5 minutes`` to keep it running.
        ``state_partitions`` defaults to the session's shuffle partitions and cannot change after
        the first run. With ``retention``, a keyed stream deletes its table versions as they expire.
        """
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        settings = dict(STATE_SETTINGS)
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self._writer(retention).option(
            "checkpointLocation", f"{self.location}/progress"
        )
        with session_settings(self.rows.sparkSession, settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start(state_partitions=state_partitions).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the output table."""
        if self.keys:
            return self._keyed_table().read()
        reader = self.rows.sparkSession.read.schema(self.rows.schema)
        return reader.parquet(f"{self.location}/table")

    def _keyed_table(self, retention: Retention | None = None) -> KeyedTable:
        spark = self.rows.sparkSession
        schema = self.prepare(
            spark.createDataFrame([], self.rows.schema).limit(0), None
        ).schema
        table_path = f"{self.location}/table"
        return KeyedTable(
            spark, table_path, schema, self.keys, self.order, retention=retention
        )

    def _writer(self, retention: Retention | None) -> DataStreamWriter:
        writer = self.rows.writeStream
        if self.keys:
            table = self._keyed_table(retention)

            def upsert_batch(batch_df: DataFrame, batch: int) -> None:
                table.upsert(
                    self.prepare(batch_df, partial(table.read_layers, batch)), batch + 1
                )

            return writer.outputMode("update").foreachBatch(upsert_batch)
        writer = writer.format("parquet").option("path", f"{self.location}/table")
        return writer.partitionBy(*self.partition_by)
