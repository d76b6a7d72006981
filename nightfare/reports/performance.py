"""Hotel performance reports based on the latest snapshots.

Window functions here run over one row per company and night, so partition size is bounded by the
number of dates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.functions.dates import in_years, trunc_to_month
from nightfare.operators.scope import attach_hotel, join_hotels
from nightfare.operators.skew import join_summary
from nightfare.operators.snapshots import ROOM_TYPE_COLUMN, deduplicate_snapshots
from nightfare.operators.spans import aggregate_date_spans
from nightfare.plans.extracts import get_reported_days
from nightfare.session import materialize
from nightfare.sources.catalog import Source, open_sources

# Matches nights with the rooms, revenue and inventory needed to compute occupancy and RevPAR.
_HAS_VALID_METRICS = (
    "net_room_revenue IS NOT NULL AND no_rooms IS NOT NULL AND inventory_rooms > 0"
)

# Exclusive upper bounds on room count for the small and medium size classes.
_SMALL_HOTEL_ROOMS = 30
_MEDIUM_HOTEL_ROOMS = 100


def hotel_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return exactly one current record per hotel and night, the basis for the other reports."""
    tables = open_sources(spark, source)
    daily_metrics = get_reported_days(tables)
    value_columns = [
        column for column in daily_metrics.columns if column != "considered_date"
    ]
    return join_hotels(daily_metrics, tables.portfolio).selectExpr(
        "hotel_id", "considered_date", *value_columns
    )


def kpi_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up occupancy, ADR and RevPAR by month and year, per hotel and for the portfolio.

    Hotels that share a company each show its metrics, but portfolio totals count the company once.
    """
    tables = open_sources(spark, source)
    monthly_metrics = materialize(
        get_reported_days(tables)
        .filter(_HAS_VALID_METRICS)
        .groupBy("company_id", trunc_to_month("considered_date").alias("month"))
        .agg(
            *aliased_exprs(
                days="count(*)",
                rooms_sold="sum(no_rooms)",
                rooms_available="sum(inventory_rooms)",
                revenue="sum(net_room_revenue)",
            )
        )
    )
    per_hotel = attach_hotel(monthly_metrics, tables.portfolio).withColumn(
        "scope", F.lit("hotel")
    )
    portfolio = monthly_metrics.join(
        tables["hotels"].select("company_id").distinct(), "company_id"
    )
    portfolio = portfolio.drop("company_id").withColumn("scope", F.lit("portfolio"))
    return (
        per_hotel.unionByName(portfolio, allowMissingColumns=True)
        .withColumn("period", F.explode(F.lit(["month", "year"])))
        .withColumn("level", F.expr("scope || '_' || period"))
        .groupBy(
            "level", "hotel_id", *aliased_exprs(period_start="trunc(month, period)")
        )
        .agg(
            *aliased_exprs(
                days="sum(days)",
                rooms_sold="sum(rooms_sold)",
                rooms_available="sum(rooms_available)",
                revenue="sum(revenue)",
            )
        )
        .selectExpr(
            "*",
            "rooms_sold / rooms_available AS occupancy",
            "try_divide(revenue, rooms_sold) AS adr",
            "revenue / rooms_available AS revpar",
        )
    )


def year_over_year(
    spark: SparkSession, source: Source, config: RunConfig = DEFAULT_RUN
) -> DataFrame:
    """Compare each hotel's monthly metrics with last year, matching days on ISO week and weekday."""
    tables = open_sources(spark, source)
    daily_metrics = get_reported_days(
        tables, date(config.year - 1, 1, 1), config.year_end
    ).filter(_HAS_VALID_METRICS)
    is_current_year = in_years("considered_date", config.year)
    calendar_window = Window.partitionBy(
        "company_id", F.weekofyear("considered_date"), F.weekday("considered_date")
    )
    metrics_struct = F.struct(
        "considered_date", "no_rooms", "inventory_rooms", "net_room_revenue"
    )
    monthly_metrics = (
        daily_metrics.withColumn(
            "partner",
            F.min(F.when(~is_current_year, metrics_struct)).over(calendar_window),
        )
        .filter(is_current_year & all_not_null("partner"))
        .groupBy("company_id", trunc_to_month("considered_date").alias("stay_month"))
        .agg(
            *aliased_exprs(
                paired_days="count(*)",
                occupancy="sum(no_rooms) / sum(inventory_rooms)",
                occupancy_last_year="sum(partner.no_rooms) / sum(partner.inventory_rooms)",
                revpar="sum(net_room_revenue) / sum(inventory_rooms)",
                revpar_last_year="sum(partner.net_room_revenue) / sum(partner.inventory_rooms)",
            )
        )
        .withColumn("revpar_ratio", F.try_divide("revpar", "revpar_last_year"))
    )
    return attach_hotel(monthly_metrics, tables.portfolio)


def rolling_performance(
    spark: SparkSession, source: Source, spans: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute occupancy and RevPAR over trailing windows of ``spans`` calendar days."""
    tables = open_sources(spark, source)
    date_window = Window.partitionBy("company_id").orderBy("day_number")
    rolling_columns = {}
    for days in spans:
        trailing_window = date_window.rangeBetween(1 - days, Window.currentRow)
        rooms_available = F.sum("inventory_rooms").over(trailing_window)
        rolling_columns[f"days_{days}"] = F.count("*").over(trailing_window)
        rolling_columns[f"occupancy_{days}"] = (
            F.sum("no_rooms").over(trailing_window) / rooms_available
        )
        rolling_columns[f"revpar_{days}"] = (
            F.sum("net_room_revenue").over(trailing_window) / rooms_available
        )
    rolling_metrics = (
        get_reported_days(tables)
        .filter(_HAS_VALID_METRICS)
        .withColumn("day_number", F.unix_date("considered_date"))
        .withColumns(rolling_columns)
        .selectExpr("company_id", "considered_date", *rolling_columns)
    )
    return attach_hotel(rolling_metrics, tables.portfolio)


def portfolio_revpar_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each hotel's nightly RevPAR with the other hotels in its size class.

    Peer groups grow with the portfolio. Because RevPAR is an integer, ranks and means can be
    computed from a small per-night histogram instead of a window over all of the night's hotels.
    """
    size_class = (
        f"CASE WHEN inventory_rooms < {_SMALL_HOTEL_ROOMS} THEN 'small' "
        f"WHEN inventory_rooms < {_MEDIUM_HOTEL_ROOMS} THEN 'medium' ELSE 'large' END AS size_class"
    )
    daily_revpar = materialize(
        hotel_days(spark, source)
        .filter("revpar IS NOT NULL AND inventory_rooms > 0")
        .selectExpr("hotel_id", "considered_date", size_class, "revpar")
    )
    histogram_key = ("considered_date", "size_class", "revpar")
    rank_window = Window.partitionBy("considered_date", "size_class").orderBy(
        F.desc("revpar")
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    peer_stats = {
        "peers": F.sum("count").over(unbounded_window) - 1,
        "total": F.sum(F.expr("count * revpar")).over(unbounded_window),
        "ahead": F.sum("count").over(rank_window) - F.col("count"),
    }
    histogram = daily_revpar.groupBy(*histogram_key).count().withColumns(peer_stats)
    return (
        join_summary(daily_revpar, histogram, histogram_key)
        .withColumn("peer_revpar", F.expr("try_divide(total - revpar, peers)"))
        .selectExpr(
            "hotel_id",
            *histogram_key,
            "peers",
            "peer_revpar",
            "try_divide(100 * revpar, peer_revpar) AS revpar_index",
            "int(ahead + 1) AS revpar_rank",
        )
    )


def sold_out_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find consecutive sold-out nights, a sign of underpricing, and their achieved rates."""
    tables = open_sources(spark, source)
    sold_out = get_reported_days(tables).filter(
        "inventory_rooms > 0 AND no_rooms >= inventory_rooms"
    )
    streak_aggs = aliased_exprs(
        nights="int(count(*))",
        overbooked_rooms="sum(no_rooms - inventory_rooms)",
        mean_adr="avg(adr)",
    )
    streaks = aggregate_date_spans(
        sold_out, ["company_id"], "considered_date", *streak_aggs
    )
    return attach_hotel(streaks, tables.portfolio)


def revpar_outliers(
    spark: SparkSession, source: Source, max_deviations: float = 6, min_nights: int = 10
) -> DataFrame:
    """Find nights whose RevPAR is far enough from the monthly median to distort scaling and tiers.

    Distance is measured using the median absolute deviation (MAD), which is robust to outliers.
    """
    tables = open_sources(spark, source)
    month_window = Window.partitionBy("company_id", "month")
    outliers = (
        get_reported_days(tables)
        .filter(all_not_null("revpar"))
        .withColumn("month", trunc_to_month("considered_date"))
        .withColumn("nights", F.count("*").over(month_window))
        .withColumn("median_revpar", F.median("revpar").over(month_window))
        .withColumn("deviation", F.expr("revpar - median_revpar"))
        .withColumn("mad", F.median(F.abs("deviation")).over(month_window))
        .filter(
            f"nights >= {min_nights} AND mad > 0 AND abs(deviation) > {max_deviations} * mad"
        )
        .selectExpr(
            "company_id",
            "considered_date",
            "revpar",
            "median_revpar",
            "mad",
            "deviation / mad AS score",
        )
    )
    return attach_hotel(outliers, tables.portfolio)


def room_type_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly occupancy, ADR and revenue share per room type from room-type snapshots."""
    tables = open_sources(spark, source)
    snapshots = tables["snapshots"].withColumnRenamed(ROOM_TYPE_COLUMN, "room_type_id")
    dedup_key = ("room_type_id", "considered_date")
    room_types = tables["room_types"].selectExpr(
        "id AS room_type_id", "hotel_id", "category"
    )
    monthly_metrics = materialize(
        deduplicate_snapshots(
            snapshots.filter(all_not_null(*dedup_key, "created_date")), dedup_key
        )
        .filter(_HAS_VALID_METRICS)
        .groupBy("room_type_id", trunc_to_month("considered_date").alias("stay_month"))
        .agg(
            *aliased_exprs(
                days="count(*)",
                rooms_sold="sum(no_rooms)",
                revenue="sum(net_room_revenue)",
                occupancy="sum(no_rooms) / sum(inventory_rooms)",
            )
        )
        .join(room_types.filter(all_not_null("hotel_id")), "room_type_id")
    )
    hotel_totals = monthly_metrics.groupBy("hotel_id", "stay_month").agg(
        *aliased_exprs(hotel_revenue="sum(revenue)")
    )
    return join_summary(
        monthly_metrics, hotel_totals, ["hotel_id", "stay_month"]
    ).selectExpr(
        "room_type_id",
        "stay_month",
        "hotel_id",
        "category",
        "days",
        "rooms_sold",
        "revenue",
        "occupancy",
        "try_divide(revenue, rooms_sold) AS adr",
        "try_divide(revenue, hotel_revenue) AS revenue_share",
    )
