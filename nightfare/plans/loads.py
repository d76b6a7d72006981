"""Jobs that load raw feeds into clean tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.config import DEFAULT_RUN, RunConfig
from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.functions.dates import within
from nightfare.operators.sheets import (
    ACCEPTED,
    CELL_FORMATS,
    get_accepted_sheet_rows,
    get_rejected_sheet_lines,
)
from nightfare.operators.skew import SizedGroups, join_summary, mark_first
from nightfare.operators.snapshots import (
    COMPANY_NIGHT_KEY,
    ROOM_TYPE_COLUMN,
    filter_keyed_snapshots,
    deduplicate_snapshots,
)
from nightfare.operators.timelines import snapshot_versions
from nightfare.plans.extracts import get_booked_nights
from nightfare.session import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
    stage,
)
from nightfare.sources.catalog import Source, open_sources
from nightfare.sources.delimited import (
    read_sheets,
    read_uploads,
    write_sheets,
    write_uploads,
)
from nightfare.sources.table import FileTable, PartitionLayout


def classify_snapshots(snapshots: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add each row's validation ``outcome``. Among duplicates, only the first loaded can pass."""
    dedup_columns = [column for column in snapshots.columns if column != "loaded_date"]
    known_companies = hotels.selectExpr("company_id", "true AS is_known").distinct()
    outcome = (
        F.when(
            ~all_not_null(*COMPANY_NIGHT_KEY, "created_date", "loaded_date"),
            "missing_key",
        )
        .when(F.isnull("is_known"), "unknown_company")
        .when(F.expr("no_rooms < 0 OR inventory_rooms < 0 OR cf_occ < 0"), "negative")
        .when(F.col("is_first"), ACCEPTED)
        .otherwise("repeat")
    )
    night_groups = SizedGroups(snapshots, COMPANY_NIGHT_KEY)
    return (
        mark_first(
            night_groups, dedup_columns, F.asc_nulls_last("loaded_date"), "is_first"
        )
        .transform(join_summary, known_companies, ["company_id"], "left")
        .select(*snapshots.columns, outcome.alias("outcome"))
    )


def load_snapshots(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load snapshots into clean and quarantine tables; return totals by load month and outcome."""
    tables = open_sources(spark, source)
    folder = resolve_output_folder(spark, output)
    classified = materialize(classify_snapshots(tables["snapshots"], tables["hotels"]))
    is_accepted = F.col("outcome") == ACCEPTED
    clean_table = FileTable(
        spark, f"{folder}/snapshots", PartitionLayout.by_month("considered_date")
    )
    clean_table.replace(classified.filter(is_accepted).drop("outcome"))
    quarantine = FileTable(spark, f"{folder}/snapshots_quarantine")
    quarantine.replace(classified.filter(~is_accepted))

    written = (
        clean_table.read()
        .withColumn("outcome", F.lit(ACCEPTED))
        .unionByName(quarantine.read())
    )
    return (
        written.groupBy(
            *aliased_exprs(load_month="trunc(loaded_date, 'month')"), "outcome"
        )
        .agg(*aliased_exprs(row_count="count(*)", rooms="coalesce(sum(no_rooms), 0)"))
        .withColumn(
            "load_month", F.expr("coalesce(date_format(load_month, 'yyyy-MM'), 'none')")
        )
    )


def merge_snapshots(target_table: FileTable, batch: DataFrame) -> None:
    """Upsert a batch into the table of current snapshots. Idempotent and order-independent."""
    keys = [*COMPANY_NIGHT_KEY, ROOM_TYPE_COLUMN]
    target_table.merge(
        deduplicate_snapshots(filter_keyed_snapshots(batch), keys),
        lambda existing, updates: deduplicate_snapshots(
            existing.unionByName(updates), keys
        ),
    )


def merge_snapshot_loads(
    spark: SparkSession,
    source: Source,
    config: RunConfig = DEFAULT_RUN,
    output: str | None = None,
) -> DataFrame:
    """Merge batches incrementally, keeping one current snapshot per company, night and room type.

    The batches are the backlog, last month's rows and the rows loaded since. The latest batch is
    merged a second time, as it would be on a retry, which has no effect.
    """
    snapshots = open_sources(spark, source)["snapshots"]
    loaded_date = F.col("loaded_date")
    backlog = snapshots.filter(
        loaded_date.isNull() | (loaded_date < config.last_month_start)
    )
    last_month = snapshots.filter(
        within("loaded_date", config.last_month_start, config.last_month_end)
    )
    latest = snapshots.filter(loaded_date > config.last_month_end)

    path = f"{resolve_output_folder(spark, output)}/current_snapshots"
    target_table = FileTable(spark, path, PartitionLayout.by_month("considered_date"))
    for batch in (backlog, last_month, latest, latest):
        merge_snapshots(target_table, batch)
    return target_table.read()


def snapshot_validity(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write snapshots as versions with validity periods (SCD Type 2) for point-in-time lookups."""
    versions = snapshot_versions(open_sources(spark, source)["snapshots"])
    path = f"{resolve_output_folder(spark, output)}/snapshot_versions"
    return FileTable(spark, path).replace(versions).read()


def booking_nights(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write one row per billable booking and night, allocating its revenue across its nights."""
    nights = get_booked_nights(open_sources(spark, source)).drop("created_date")
    path = f"{resolve_output_folder(spark, output)}/booking_nights"
    return (
        FileTable(spark, path, PartitionLayout.by_month("stay_date"))
        .replace(nights)
        .read()
    )


def load_prior_year(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    sheets: str | None = None,
) -> DataFrame:
    """Load prior-year sheets into typed and quarantine tables; return each line's outcome.

    ``sheets`` is a folder of CSV files. If omitted, the source table is first exported to that
    format. Lines with too many or too few cells are always rejected and are quarantined with
    their raw text.
    """
    if sheets is None:
        sheets = f"{create_scratch_folder(spark)}/sheets"
        write_sheets(open_sources(spark, source)["prior_year"], sheets)
        lines = read_sheets(spark, sheets, line_end="\n")
    else:
        lines = read_sheets(spark, sheets)

    folder = resolve_output_folder(spark, output)
    typed_table = FileTable(spark, f"{folder}/prior_year_figures").replace(
        get_accepted_sheet_rows(lines)
    )
    quarantine = FileTable(spark, f"{folder}/prior_year_quarantine")
    quarantine.replace(get_rejected_sheet_lines(lines))
    accepted = typed_table.read().withColumn("outcome", F.lit(ACCEPTED))
    rejected = quarantine.read().select("hotel_id", "line_no", "outcome")
    return rejected.unionByName(accepted, allowMissingColumns=True)


def screen_sheet_uploads(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    sheets: str | None = None,
) -> DataFrame:
    """Validate uploaded sheets as raw text, so that values cannot shift into the wrong column.

    ``sheets`` is a folder of text files whose lines hold a hotel id, a line number and four cells.
    If omitted, the source table is first exported to that format. Valid lines go to a typed table,
    and the rest are quarantined with their ``raw_line``. Returns each line's cell count, outcome
    and parsed values or raw text, read back from the written tables.
    """
    if sheets is None:
        sheets = f"{create_scratch_folder(spark)}/uploads"
        write_uploads(open_sources(spark, source)["prior_year"], sheets)
    lines = stage(read_uploads(spark, sheets))
    folder = resolve_output_folder(spark, output)

    typed_table = FileTable(spark, f"{folder}/uploaded_figures").replace(
        get_accepted_sheet_rows(lines)
    )
    quarantine = FileTable(spark, f"{folder}/upload_quarantine")
    rejected = get_rejected_sheet_lines(lines)
    quarantine.replace(
        rejected.select("hotel_id", "line_no", "cell_count", "outcome", "raw_line")
    )
    validation_columns = {
        "cell_count": F.lit(len(CELL_FORMATS)),
        "outcome": F.lit(ACCEPTED),
    }
    accepted = typed_table.read().withColumns(validation_columns)
    return quarantine.read().unionByName(accepted, allowMissingColumns=True)
