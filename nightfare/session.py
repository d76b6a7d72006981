"""Spark session setup and shared storage for intermediate data."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from typing import Any
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightfare.sources.files import TEMP_FOLDER, ScratchFolder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"
# Spark rejects tables with more buckets than this.
_MAX_BUCKETS = 100_000

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _SKEW_JOIN_SETTING: "true",
    # Use a shuffled hash join when build-side partitions are small, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A pricing task chains many sorts, and each reserves a memory page of up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
    # One run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing up to this many folders on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Plans are rendered for listeners after every stage, by default in the most verbose format.
    "spark.sql.ui.explainMode": "simple",
}

_materialized: WeakSet[DataFrame] = WeakSet()
_scoped_folders: ContextVar[list[ScratchFolder]] = ContextVar("scoped")


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("nightfare").config(map=options).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization, unless the session already sets this option.

    By default, Spark splits skewed partitions only if no downstream operator needs the same
    partitioning, leaving a hot night key in one task across a chain of joins. Results are unaffected.
    """
    if spark.conf.get(_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(_SKEW_JOIN_SETTING, "true")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="nightfare-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique path under the shared folder."""
    if output:
        return output.rstrip("/")
    return f"{get_shared_folder(spark)}/nightfare-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage, kept until its `scratch_scope` or the application ends."""
    return _allocate_scratch_folder(spark).path


def _allocate_scratch_folder(spark: SparkSession) -> ScratchFolder:
    folder = ScratchFolder(spark, get_shared_folder(spark))
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data staged within the block on exit. Results must be written elsewhere."""
    created_folders: list[ScratchFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to improve executor utilization, and return their results.

    If a step fails, its exception is raised after the other steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


class OnceCache:
    """Thread-safe cache where the first caller for a key computes its value while others block."""

    def __init__(self) -> None:
        self._values: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def __call__(self, key: Hashable, factory: Callable[[], Any]) -> Any:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._values:
                self._values[key] = factory()
        return self._values[key]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty and can prune from query plans."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` once to the shared folder, so the data survives executor loss."""
    if rows not in _materialized:
        get_shared_folder(rows.sparkSession)
        rows = rows.checkpoint()
        _materialized.add(rows)
    return rows


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch folder and read them back.

    Unlike with ``materialize``, the data is compressed, readers get column pruning and filter
    pushdown, and Spark has size statistics for join planning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_for_application(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` for the lifetime of the application, even inside a `scratch_scope`."""
    return Context().run(stage, rows)


def stage_in_buckets(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Stage ``rows`` bucketed by ``key``, so that per-key operations need no further shuffle.

    Each task writes one file per bucket it has rows for, so repartition ``rows`` by the key first.
    Spark keeps bucketing metadata only in its catalog. The catalog entry is dropped immediately;
    the files and the returned DataFrame remain valid.
    """
    spark = rows.sparkSession
    writer = rows.write.bucketBy(min(buckets, _MAX_BUCKETS), key)
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=create_scratch_folder(spark))
        return spark.table(table_name)


@contextmanager
def staged_for_now(
    rows: DataFrame, key: str, buckets: int, column: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Stage ``rows`` like `stage_in_buckets`, keeping a large ``column`` only within the block.

    Yields two DataFrames from a single write: the rows without ``column``, which remain valid after
    the block, and ``key`` with ``column``, whose files are deleted on exit.
    """
    spark, retained_df, buckets = (
        rows.sparkSession,
        rows.drop(column),
        min(buckets, _MAX_BUCKETS),
    )
    folder = _allocate_scratch_folder(spark)
    split_df = rows.selectExpr(
        "*", f"explode(array(0, 1)) AS {TEMP_FOLDER}"
    ).selectExpr(
        key,
        *(
            f"if({TEMP_FOLDER} = 0, {name}, NULL) AS {name}"
            for name in retained_df.columns
            if name != key
        ),
        f"if({TEMP_FOLDER} = 1, {column}, NULL) AS {column}",
        TEMP_FOLDER,
    )
    with _temporary_table_name(spark) as combined_table, _temporary_table_name(
        spark
    ) as retained_table:
        writer = split_df.write.partitionBy(TEMP_FOLDER).bucketBy(buckets, key)
        writer.saveAsTable(combined_table, "parquet", path=folder.path)
        schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in retained_df.dtypes)
        location = f"{folder.path}/{TEMP_FOLDER}=0"
        spark.sql(
            f"CREATE TABLE {retained_table} ({schema_ddl}) USING parquet LOCATION {location!r} "
            f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS"
        )
        retained_df = spark.table(retained_table)
    temporary_df = spark.read.schema(
        split_df.select(key, column, TEMP_FOLDER).schema
    ).parquet(folder.path)
    try:
        yield retained_df, temporary_df.filter(f"{TEMP_FOLDER} = 1").drop(TEMP_FOLDER)
    finally:
        folder.remove_passing()


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"nightfare_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
