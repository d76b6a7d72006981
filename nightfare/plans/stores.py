"""Output tables, partitioned so that a write touches only the affected partitions.

Source tables are read-only. The first job for an output folder copies the serving table and the
price history into it, and subsequent jobs use those copies.
"""

import math
from itertools import pairwise
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.operators.scope import filter_priced_hotels
from nightfare.operators.skew import join_summary
from nightfare.session import stage
from nightfare.sources.catalog import Sources
from nightfare.sources.footers import highest_in_footers
from nightfare.sources.table import NULL_PARTITION, FileTable, PartitionLayout

# Spark config key for the target hotel count per range partition within a month of a new serving table.
HOTELS_PER_RANGE_SETTING = "spark.nightfare.hotelsPerRange"
_DEFAULT_HOTELS_PER_RANGE = 500

_MIN_RANGES, _MAX_RANGES = 4, 4096
_ID_QUANTILES = 16


def build_hotel_range_layout(
    hotels: DataFrame, hotels_per_range: int
) -> PartitionLayout:
    """Build a ``hotel_id`` range layout with about ``hotels_per_range`` priced hotels per partition.

    The range width is based on the median gap between ID quantiles, so outliers do not inflate it.
    """
    quantiles_expr = F.percentile_approx(
        "id", [n / _ID_QUANTILES for n in range(_ID_QUANTILES + 1)]
    )
    hotel_count, id_quantiles = (
        filter_priced_hotels(hotels).agg(F.count("*"), quantiles_expr).first()
    )
    num_ranges = min(
        max(math.ceil(hotel_count / hotels_per_range), _MIN_RANGES), _MAX_RANGES
    )
    id_span = _ID_QUANTILES * median(
        high - low for low, high in pairwise(id_quantiles or [0, 0])
    )
    return PartitionLayout.by_range(
        "hotel_id", max(int(id_span // num_ranges), 1), num_ranges
    )


def serving_table(spark: SparkSession, tables: Sources, folder: str) -> FileTable:
    """Open the serving table, initializing it from the source if it does not exist.

    The table is partitioned by month and hotel ID range. Writes touch only the affected partitions.
    """
    path = f"{folder}/pricing_state"
    if (table := FileTable(spark, path)).exists():
        return table
    hotels_per_range = int(
        spark.conf.get(HOTELS_PER_RANGE_SETTING, str(_DEFAULT_HOTELS_PER_RANGE))
    )
    layouts = PartitionLayout.by_month("considered_date"), build_hotel_range_layout(
        tables["hotels"], hotels_per_range
    )
    return FileTable(spark, path, *layouts).copy_from(tables["pricing_state"])


def open_price_history(spark: SparkSession, folder: str) -> FileTable:
    """Open the price history table, partitioned by version. The table may not exist yet."""
    return FileTable(
        spark, f"{folder}/price_history", PartitionLayout.by_number("version", "run")
    )


def history_table(spark: SparkSession, tables: Sources, folder: str) -> FileTable:
    """Return the table from `open_price_history`, initializing it from the source if missing."""
    table = open_price_history(spark, folder)
    return table if table.exists() else table.copy_from(tables["price_history"])


def pending_records(spark: SparkSession, folder: str) -> FileTable:
    """Open the table of history records, if any, staged by the latest run before its serving write."""
    return FileTable(spark, f"{folder}/pending_records")


def with_stored_history(tables: Sources, history: FileTable) -> Sources:
    """Return the sources with ``price_history`` replaced by a snapshot of ``history``, if it exists."""
    if not history.exists():
        return tables
    history_rows = history.read()
    version_paths = [
        path for path in history.current_folders() if not path.endswith(NULL_PARTITION)
    ]
    return tables.replace(price_history=history_rows).with_max_version(
        lambda: highest_in_footers(history_rows.sparkSession, version_paths, "version")
    )


class Archive:
    """An exactly-once archive of the rows removed from a table for a given ``reason``.

    A move is two commits with the same label: an append to the archive, then a delete from the
    table. If the job fails between them, the table lacks that label and `settle` completes the delete.
    """

    def __init__(self, spark: SparkSession, table: FileTable, reason: str) -> None:
        self._table, self._reason = table, reason
        self._archive = FileTable(spark, f"{table.path}_{reason}")

    def read(self) -> DataFrame:
        return self._archive.read()

    def move(self, df: DataFrame) -> None:
        """Move the rows in ``df`` from the table to the archive.

        Any previous move must be complete (see `settle`), and ``df`` must include every copy of a
        duplicated row.
        """
        df = stage(df)
        self._archive.create_if_missing(df.schema)
        if not df.isEmpty():
            self._archive.append(df, self._label(self._archive.commit_count() + 1))
            self.settle()

    def settle(self) -> None:
        """Complete the last move, rewriting only the partitions that contain its rows."""
        label = self._label(self._archive.commit_count())
        if self._archive.has_committed(label):
            self._table.merge(self._archive.read_written(label), _exclude_rows, label)

    def _label(self, commit_number: int) -> str:
        return f"{self._reason} {commit_number}"


def _exclude_rows(stored: DataFrame, gone: DataFrame) -> DataFrame:
    row_struct = F.struct(*stored.columns).alias("_row")
    excluded_rows = gone.select(row_struct).distinct()
    return join_summary(
        stored.select(row_struct), excluded_rows, ["_row"], "left_anti"
    ).select("_row.*")
