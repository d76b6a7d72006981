"""Nightly run orchestration: load inputs, compute prices, and write the report and output tables."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.operators.history import build_price_records
from nightfare.operators.series import HotelSeries
from nightfare.operators.serving import (
    HOTEL_NIGHT_KEY,
    get_last_per_night,
    get_new_hotel_rows,
    order_by_date,
    overlay_by_row_number,
    apply_stored_prices,
    stored_prices,
    get_updated_rows,
)
from nightfare.plans.extracts import holiday_adjusted_prices
from nightfare.plans.pricing import compute_fresh_prices, build_performance_and_pace
from nightfare.session import OnceCache, materialize, run_concurrently
from nightfare.sources.catalog import Source, open_sources
from nightfare.sources.delimited import PriceReport
from nightfare.sources.id_ranges import prefilter_by_hotel_ids
from nightfare.sources.schemas import PRICED_COLUMNS
from nightfare.sources.table import FileTable, Table

logger = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. No later write has started, and the cause is chained."""

    def __init__(self, stage: str, cause: Exception) -> None:
        super().__init__(f"Stage '{stage}' failed: {cause}")
        self.stage = stage


@contextmanager
def _stage(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except StageFailed:
        raise
    except Exception as error:
        raise StageFailed(name, error) from error
    logger.info("Stage '%s' finished after %.1f s", name, time.monotonic() - start_time)


@dataclass(frozen=True)
class PricingInputs:
    """Inputs to a pricing run: the hotels, three extracts and the maximum stored version.

    ``stored_prices`` holds the best adjusted price for each night. It is bucketed by hotel in the
    same way as ``performance`` and ``pace``.
    """

    hotels: DataFrame
    performance: HotelSeries
    pace: DataFrame
    adjusted_prices: DataFrame
    stored_prices: DataFrame
    max_version: int | None


def fetch(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    hotel_ids: Sequence[int] | None = None,
) -> PricingInputs:
    """Validate the sources and load the inputs for ``hotel_ids`` (default: all priced hotels)."""
    tables = open_sources(spark, source)
    tables = (
        tables if hotel_ids is None else tables.for_hotels(hotel_ids)
    ).for_priced_hotels()

    def load_history_prices() -> tuple[DataFrame, DataFrame]:
        adjusted_prices = holiday_adjusted_prices(spark, tables, config)
        return adjusted_prices, tables.portfolio.in_buckets(
            stored_prices(adjusted_prices)
        )

    performance_and_pace, history_prices, (max_version_row,) = run_concurrently(
        spark,
        lambda: build_performance_and_pace(spark, tables, config),
        load_history_prices,
        lambda: tables.max_version().collect(),
    )
    return PricingInputs(
        tables["hotels"],
        *performance_and_pace,
        *history_prices,
        max_version_row.max_version,
    )


class PricingRun:
    """A single pricing run whose results are computed lazily and cached.

    Writes are labeled with the run time, which identifies the run and makes it idempotent: a retry
    after a crash performs only the uncommitted writes, and rerunning a completed run is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        config: RunConfig = DEFAULT_RUN,
        hotel_ids: Sequence[int] | None = None,
    ) -> None:
        self._spark = spark
        self._source = source
        self._config = config
        self._hotel_ids = hotel_ids
        self._label = config.run_label
        self._once = OnceCache()

    @cached_property
    def inputs(self) -> PricingInputs:
        with _stage("fetch"):
            return fetch(self._spark, self._source, self._config, self._hotel_ids)

    @cached_property
    def _fresh_and_stored(self) -> DataFrame:
        with _stage("price"):
            inputs = self.inputs
            combined_prices = compute_fresh_prices(
                inputs.performance, inputs.pace, self._config, inputs.stored_prices
            )
            return inputs.performance.keep(combined_prices)

    @cached_property
    def prices(self) -> DataFrame:
        """The prices computed by this run."""
        return self._fresh_and_stored.selectExpr(*PRICED_COLUMNS)

    @cached_property
    def serving_copy(self) -> DataFrame:
        """The priced rows with their index and price replaced by the stored, event-adjusted values."""
        if not self._config.overlay_by_position:
            return apply_stored_prices(self._fresh_and_stored).selectExpr(
                *PRICED_COLUMNS
            )
        with _stage("overlay"):
            overlaid = overlay_by_row_number(self.prices, self.inputs.adjusted_prices)
            return materialize(overlaid.selectExpr(*PRICED_COLUMNS))

    @cached_property
    def records(self) -> DataFrame:
        """This run's price indexes as history records, with the next version number."""
        return build_price_records(
            self.prices,
            self.inputs.hotels,
            version=(self.inputs.max_version or 0) + 1,
            run_time=self._config.run_time,
            store_prices=self._config.store_prices,
        )

    def write_report(self, report: PriceReport) -> None:
        """Overwrite the report with this run's prices, sorted by hotel and date."""
        with _stage("report"):
            report.replace(order_by_date(self.prices))

    def set_records_aside(self, pending: FileTable) -> None:
        """Stage `records` before the serving write so a retry after that write can append them."""
        with _stage("set aside"):
            pending.replace(self.records.withColumn("label", F.lit(self._label)))

    def write_serving_table(self, serving: Table) -> None:
        """Update matching nights for existing hotels and insert all rows for new hotels.

        With ``insert_missing_dates``, deduplicate by hotel and night and upsert every night instead.
        """
        with _stage("serve"):
            if not serving.has_committed(self._label):
                serving.upsert(self._changes_to(serving), HOTEL_NIGHT_KEY, self._label)

    def append_version(self, history: Table) -> None:
        """Append `records` to the price history."""
        with _stage("append"):
            if not history.has_committed(self._label):
                history.append(self.records, self._label)

    def publish(
        self,
        report: PriceReport,
        serving: Table,
        history: Table,
        pending: FileTable | None = None,
    ) -> None:
        """Write the report, the serving table and finally the history, which marks the run complete.

        With ``pending``, a run interrupted after its serving write resumes from the records staged
        there, so the history version matches the prices in the report.
        """
        if history.has_committed(self._label):
            logger.info("Nothing to do: %s has already been published", self._label)
            return
        serving_committed = serving.has_committed(self._label)
        if serving_committed and pending and self._append_pending(pending, history):
            return
        # Both concurrent tasks use the prices, so evaluate them first to avoid computing them twice.
        spark = self.prices.sparkSession
        serving_tasks = [] if serving_committed else [lambda: self._changes_to(serving)]
        run_concurrently(spark, lambda: self.write_report(report), *serving_tasks)
        if pending:
            self.set_records_aside(pending)
        self.write_serving_table(serving)
        self.append_version(history)

    def _append_pending(self, pending: FileTable, history: Table) -> bool:
        """Append this run's staged records as the next version, and return whether any existed."""
        with _stage("append"):
            if not pending.exists():
                return False
            records = pending.read().filter(F.col("label") == self._label).drop("label")
            if records.isEmpty():
                return False
            ((max_version,),) = (
                open_sources(self._spark, self._source).max_version().collect()
            )
            next_version = F.lit((max_version or 0) + 1).cast("bigint")
            history.append(records.withColumn("version", next_version), self._label)
            return True

    def _changes_to(self, serving: Table) -> DataFrame:
        """Return the rows to upsert. Safe to call concurrently with the report write."""

        def build_upsert_rows() -> DataFrame:
            incoming = self.serving_copy
            if self._config.insert_missing_dates:
                return get_last_per_night(incoming)
            state = self._served_rows(serving)
            return get_updated_rows(state, incoming).unionByName(
                get_new_hotel_rows(state, incoming)
            )

        with _stage("serve"):
            return self._once(serving, lambda: materialize(build_upsert_rows()))

    def _served_rows(self, serving: Table) -> DataFrame:
        """Read the serving table, pruning partitions when the run is limited to specific hotels."""
        if self._hotel_ids is None:
            return serving.read()
        partition_rows = serving.read_near(
            self.inputs.hotels.selectExpr("id AS hotel_id")
        )
        return prefilter_by_hotel_ids(partition_rows, self._hotel_ids)
