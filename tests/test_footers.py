"""Tests that the maximum version is read from Parquet footer statistics when available."""

import pyarrow.parquet as pq
import pytest

from nightfare.plans.stores import with_stored_history, history_table
from nightfare.sources.catalog import open_sources
from nightfare.sources.schemas import SCHEMAS
from nightfare.steps.publishing import highest_version
from tests.support import make_arrow_table, get_physical_plan, rows

PUSHED_MAX_AGGREGATION = "PushedAggregation: [MAX(version)]"


def write_history(directory, versions, **options):
    records = make_arrow_table(
        SCHEMAS["price_history"], [{"version": v} for v in versions]
    )
    pq.write_table(
        records, directory / "price_history.parquet", row_group_size=2, **options
    )
    return directory


def test_max_version_reads_only_the_footer(spark, tmp_path):
    path = write_history(tmp_path, [3, None, 9, 4, -1]) / "price_history.parquet"
    # Zero out the data pages so that only the footer is readable.
    content = path.read_bytes()
    footer_size = pq.read_metadata(path).serialized_size + 8
    path.write_bytes(
        content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
    )
    version_df = highest_version(spark, tmp_path)
    assert PUSHED_MAX_AGGREGATION in get_physical_plan(version_df)
    assert version_df.dtypes == [("max_version", "bigint")] and rows(version_df) == [
        (9,)
    ]
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


@pytest.mark.parametrize(
    "versions, statistics, expected",
    [
        ([], True, None),
        ([None] * 3, True, None),
        ([None, None, 5], True, 5),
        ([7, 2], False, 7),
    ],
    ids=["empty", "all null", "a row group of nulls", "no statistics"],
)
def test_max_version_falls_back_to_column_scan_without_usable_statistics(
    spark, tmp_path, versions, statistics, expected
):
    write_history(tmp_path, versions, write_statistics=statistics)
    assert rows(highest_version(spark, tmp_path)) == [(expected,)]


def test_stored_history_uses_aggregate_pushdown_despite_manual_records(spark, tmp_path):
    tables = open_sources(spark, write_history(tmp_path, [None, None, 2, 10]))
    history = history_table(spark, tables, str(tmp_path / "out"))
    version_df = with_stored_history(tables, history).max_version()
    assert PUSHED_MAX_AGGREGATION in get_physical_plan(version_df) and rows(
        version_df
    ) == [(10,)]


def test_max_version_reflects_replaced_history_but_ignores_hotel_filter(spark, messy):
    tables = open_sources(spark, messy)
    ((max_version,),) = rows(tables["price_history"].selectExpr("max(version)"))
    assert rows(tables.for_hotels([]).max_version()) == [(max_version,)]
    older_df = tables["price_history"].filter(f"version < {max_version}")
    assert rows(tables.replace(price_history=older_df).max_version()) < [(max_version,)]
