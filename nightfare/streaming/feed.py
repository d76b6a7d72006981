"""Stream a source table from Parquet files that arrive in a landing folder."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.session import empty_dataframe, resolve_output_folder, scratch_scope
from nightfare.sources.catalog import Source, conform_to_schema, open_sources
from nightfare.sources.files import Folder
from nightfare.sources.schemas import SCHEMAS

# Arrival time column for each table. A replay delivers stored rows in this order.
_ARRIVAL_COLUMNS = {
    "snapshots": "loaded_date",
    "bookings": "created_date",
    "price_history": "created_date",
}
_NUM_DELIVERIES = 3

_READER_OPTIONS = {
    # Split a backlog into micro-batches of about this size so progress is committed incrementally.
    "maxBytesPerTrigger": 256 * 1024**3,
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    "maxFileAge": "36500d",
}

_STATE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Starting a query temporarily changes the session config, so serialize starts across threads.
_QUERY_START_LOCK = threading.Lock()


class Feed:
    """A streaming source table and the folder that holds one job's tables and checkpoints.

    Args:
        table: Name of the source table to stream.
        job_name: The job's subfolder within ``output``.
        landing: Folder where new source files arrive. If unset, the stored table is replayed in
            several deliveries to backfill the job's tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        table: str,
        job_name: str,
        output: str | None,
        landing: str | None,
    ) -> None:
        self.folder = f"{resolve_output_folder(spark, output)}/{job_name}"
        self.static = open_sources(spark, source)
        self._spark = spark
        self._table = table
        self._landing = landing
        self._replay_folder = f"{self.folder}/deliveries"

        # Unlike a plain path, a glob can change across restarts, e.g. from replay to landing.
        input_glob = f"{landing or self._replay_folder}/[^_.]*"
        reader = spark.readStream.schema(SCHEMAS[table]).options(**_READER_OPTIONS)
        self.rows = conform_to_schema(reader.parquet(input_glob), table)
        self.sources = self.static.replace(**{table: self.rows})

    def consume(
        self, updates: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``write_batch`` on each micro-batch of ``updates``, a stream derived from this feed.

        Blocks until all available data is written. The next call resumes from the checkpoint. A
        micro-batch that is retried after a failure keeps the same batch ID.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A stateful stream disables adaptive query execution in its cloned session. The union
            # rebinds the micro-batch to the job's original session.
            with scratch_scope():
                write_batch(
                    empty_dataframe(self._spark, batch_df.schema).union(batch_df),
                    batch_id,
                )

        writer = (
            updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(availableNow=True)
            .foreachBatch(process_batch)
        )
        for _ in self._deliveries():
            with _QUERY_START_LOCK, _use_rocksdb_state_store(self._spark):
                query = writer.start()
            query.awaitTermination()

    def _deliveries(self) -> Iterator[None]:
        """Yield when files are ready: once for a landing folder, or after each replay delivery."""
        if self._landing:
            yield
            return
        source_df = self.static[self._table]
        arrival_day = F.expr(
            f"coalesce(unix_date(to_date({_ARRIVAL_COLUMNS[self._table]})), 0)"
        )
        # Exact quantiles over whole days are cheap and keep the splits deterministic on resume.
        fractions = [index / _NUM_DELIVERIES for index in range(1, _NUM_DELIVERIES)]
        quantiles = source_df.agg(F.percentile(arrival_day, fractions)).first()[0] or []
        bounds = [float("-inf"), *quantiles, float("inf")]
        folder = Folder(self._spark, self._replay_folder)
        for index, (lower, upper) in enumerate(zip(bounds, bounds[1:])):
            if not any(name.startswith(f"{index}-") for name in folder.names()):
                # Stage each attempt in a unique folder, hidden from the stream until complete.
                name = f"{index}-{uuid.uuid4().hex}"
                delivery_df = source_df.filter(
                    (arrival_day > lower) & (arrival_day <= upper)
                )
                delivery_df.write.parquet(f"{self._replay_folder}/_{name}")
                folder.rename(f"_{name}", name)
            yield


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is set.

    Late data is never dropped, so there is no watermark and state can outgrow the JVM heap.
    """
    if spark.conf.get(_STATE_PROVIDER_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_PROVIDER_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_PROVIDER_SETTING)
