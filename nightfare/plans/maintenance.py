"""Jobs that compact, roll back, archive and refresh stored prices between full runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.operators.history import PRICE_KEY, get_latest_valid_timestamps
from nightfare.operators.scope import filter_priced_hotels, scope_to_targets
from nightfare.operators.serving import HOTEL_NIGHT_KEY, overlay_stored_prices
from nightfare.operators.skew import SizedGroups, mark_first
from nightfare.operators.snapshots import filter_hotel_level_snapshots
from nightfare.plans.extracts import (
    filter_forward_horizon,
    holiday_adjusted_prices,
    filter_year_window,
)
from nightfare.plans.pricing import dynamic_prices
from nightfare.plans.stores import (
    Archive,
    with_stored_history,
    history_table,
    build_hotel_range_layout,
    serving_table,
    open_price_history,
)
from nightfare.session import materialize, resolve_output_folder, stage
from nightfare.sources.catalog import Source, Sources, open_sources
from nightfare.sources.table import FileTable

_INITIAL_PRICES_LABEL = "prices from the snapshots loaded by today"
_RETIRED = "retired"


def compact_price_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compact the price history to the records that pricing still reads, and archive the rest.

    Uses the output folder's history, falling back to the source's if there is none yet. Retention
    is by timestamp, but one record of the highest version is always kept so that its number is not
    reused. The archive is written first; if the job fails after that, the next run completes it.
    """
    tables = open_sources(spark, source)
    folder = resolve_output_folder(spark, output)
    table = _recover_history(spark, tables, folder)
    history = table.read() if table.exists() else tables["price_history"]
    columns = history.columns

    latest_timestamps = get_latest_valid_timestamps(history).withColumn(
        "is_latest", F.lit(True)
    )
    flagged = stage(
        mark_first(
            SizedGroups(history, PRICE_KEY), columns, F.col("created_date"), "is_first"
        )
        .join(latest_timestamps, [*PRICE_KEY, "created_date"], "left")
        .fillna(False, ["is_latest"])
    )
    max_version_record = (
        flagged.filter(all_not_null("version"))
        .orderBy(
            F.desc("version"), F.desc("is_latest"), *map(F.asc_nulls_last, columns)
        )
        .limit(1)
        .select(F.struct(*columns))
    )
    is_max_version_record = F.struct(*columns).eqNullSafe(
        materialize(max_version_record).scalar()
    )
    is_retained = F.col("is_first") & (F.col("is_latest") | is_max_version_record)

    archive = _archive(spark, folder)
    label = _compaction_label(archive.commit_count() + 1)
    archive.append(flagged.filter(~is_retained).select(*columns), label)
    return table.replace(flagged.filter(is_retained).select(*columns), label).read()


def _archive(spark: SparkSession, folder: str) -> FileTable:
    return FileTable(spark, f"{folder}/price_history_archive")


def _compaction_label(commit_number: int) -> str:
    return f"compaction {commit_number}"


def _recover_history(spark: SparkSession, tables: Sources, folder: str) -> FileTable:
    """Return the folder's history table after removing rows archived by an interrupted job.

    Versions appended by later runs are left unchanged.
    """
    table = open_price_history(spark, folder)
    archive = _archive(spark, folder)
    Archive(spark, table, _RETIRED).settle()
    label = _compaction_label(archive.commit_count())
    if archive.exists() and not table.has_committed(label):
        history = table.read() if table.exists() else tables["price_history"]
        table.replace(history.exceptAll(archive.read_written(label)), label)
    return table


def rollback_price_version(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
    version: int | None = None,
) -> DataFrame:
    """Roll back a bad run: invalidate its version and serve prices from the remaining history.

    The records of ``version`` (default: the highest) are kept with a null index, so the number is
    not reused. The upcoming nights they priced fall back to the event-adjusted price of earlier
    records, or to null. Returns the index, price and ``affected`` flag of every serving row.
    The job is idempotent, even after a failure between writes. Only that version of the history
    is rewritten, and only once.
    """
    tables = open_sources(spark, source)
    folder = resolve_output_folder(spark, output)
    _recover_history(spark, tables, folder)
    serving = serving_table(spark, tables, folder)
    history = history_table(spark, tables, folder)
    if version is None:
        ((version,),) = with_stored_history(tables, history).max_version().collect()
    is_rolled_back = F.col("version") == F.lit(version)
    version_records = history.read().filter(is_rolled_back)
    record_with_index = version_records.filter(all_not_null("price_index")).limit(1)
    if not record_with_index.isEmpty():
        updated_index = F.when(is_rolled_back, None).otherwise(F.col("price_index"))
        history.merge(
            record_with_index,
            lambda existing, _: existing.withColumn("price_index", updated_index),
        )

    upcoming_records = filter_forward_horizon(version_records, config)
    affected_nights = materialize(
        scope_to_targets(upcoming_records, tables.portfolio, "hotel_id", "room_type_id")
        .selectExpr("hotel_id", "date_day AS considered_date", "true AS affected")
        .distinct()
    )
    upcoming_prices = serving.read_between(config.today, config.year_end)
    adjusted_prices = holiday_adjusted_prices(
        spark, with_stored_history(tables, history), config
    )
    restored_prices = overlay_stored_prices(
        upcoming_prices.join(affected_nights, list(HOTEL_NIGHT_KEY), "left_semi"),
        adjusted_prices,
    )
    serving.upsert(restored_prices, HOTEL_NIGHT_KEY)
    serving_prices = serving.read().select(
        *HOTEL_NIGHT_KEY, "price_index", "dynamic_price"
    )
    return serving_prices.join(affected_nights, list(HOTEL_NIGHT_KEY), "left").fillna(
        False, ["affected"]
    )


def retire_hotels(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Archive the serving and history rows of hotels that were removed or are no longer priced.

    Records of the highest version are kept so that its number is not reused. Rows with a null
    hotel id are also kept. Only partitions that held archived rows are rewritten, and a job that
    failed between writes is completed by the next run. Returns the count and index total of the
    retained and archived rows per table and hotel.
    """
    tables = open_sources(spark, source)
    folder = resolve_output_folder(spark, output)
    _recover_history(spark, tables, folder)
    serving = serving_table(spark, tables, folder)
    history = history_table(spark, tables, folder)
    ((max_version,),) = with_stored_history(tables, history).max_version().collect()
    priced_hotels = filter_priced_hotels(tables["hotels"]).selectExpr(
        "id AS hotel_id", "false AS retired"
    )

    def archive_retired_rows(
        table_name: str, table: FileTable, is_exempt: Column
    ) -> DataFrame:
        archive = Archive(spark, table, _RETIRED)
        archive.settle()
        candidates = table.read().filter(all_not_null("hotel_id") & ~is_exempt)
        archive.move(
            candidates.join(priced_hotels, "hotel_id", "left_anti").selectExpr(
                *candidates.columns
            )
        )
        columns = (f"'{table_name}' AS table_name", "hotel_id", "price_index")
        retained = table.read().selectExpr(*columns, "true AS kept")
        return retained.union(archive.read().selectExpr(*columns, "false AS kept"))

    totals = aliased_exprs(
        kept_rows="count_if(kept)",
        archived_rows="count_if(NOT kept)",
        kept_index="sum(price_index) FILTER (WHERE kept)",
        archived_index="sum(price_index) FILTER (WHERE NOT kept)",
    )
    return (
        archive_retired_rows("pricing_state", serving, F.lit(False))
        .union(
            archive_retired_rows(
                "price_history",
                history,
                (F.col("version") == max_version).eqNullSafe(True),
            )
        )
        .groupBy("table_name", "hotel_id")
        .agg(F.struct(*totals).alias("totals"))
        .join(priced_hotels, "hotel_id", "left")
        .withColumn("retired", F.coalesce("retired", F.isnotnull("hotel_id")))
        .select("table_name", "hotel_id", "retired", "totals.*")
    )


def reprice_changed_hotels(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
    hotels_per_range: int = 4,
) -> DataFrame:
    """Reprice only the hotels with snapshots loaded after today, and compare old and new prices.

    The day's first call writes baseline prices from the snapshots loaded by today, and every call
    compares against that baseline. Hotels are repriced in full, because one new snapshot can shift
    the scaling and tiers of an entire year. The table is partitioned into at most a few thousand
    ranges of about ``hotels_per_range`` hotels, and only changed partitions are rewritten.
    """
    tables = open_sources(spark, source)
    snapshots = tables["snapshots"]
    is_new = F.col("loaded_date") > config.today

    path = f"{resolve_output_folder(spark, output)}/prices/{config.today}"
    price_table = FileTable(
        spark, path, build_hotel_range_layout(tables["hotels"], hotels_per_range)
    )
    if not price_table.has_committed(_INITIAL_PRICES_LABEL):
        baseline_tables = tables.replace(
            snapshots=snapshots.filter(F.isnull("loaded_date") | ~is_new)
        )
        price_table.replace(
            dynamic_prices(spark, baseline_tables, config), _INITIAL_PRICES_LABEL
        )
    old_prices = price_table.read_written(_INITIAL_PRICES_LABEL)

    new_snapshots = filter_year_window(
        filter_hotel_level_snapshots(snapshots.filter(is_new)), config
    )
    changed_hotels = tables["hotels"].join(
        new_snapshots.select("company_id").distinct(), "company_id", "left_semi"
    )
    new_prices = materialize(
        dynamic_prices(spark, tables.for_hotels(changed_hotels), config)
    )
    price_table.upsert(new_prices, ["hotel_id"])

    old_by_night = old_prices.groupBy(*HOTEL_NIGHT_KEY).agg(
        *aliased_exprs(old_price="max(dynamic_price)")
    )
    new_by_night = new_prices.groupBy(*HOTEL_NIGHT_KEY).agg(
        *aliased_exprs(new_price="max(dynamic_price)")
    )
    comparison = old_by_night.join(new_by_night, list(HOTEL_NIGHT_KEY), "right")
    return comparison.withColumn(
        "moved", F.expr("old_price IS DISTINCT FROM new_price")
    )
