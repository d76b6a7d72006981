"""Tests for partition pruning of the serving table in runs for a subset of hotels."""

from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from nightfare.operators.scope import filter_priced_hotels, scope_to_targets
from nightfare.plans.publishing import publish_prices
from nightfare.plans.stores import serving_table
from nightfare.sources.catalog import open_sources
from nightfare.sources.table import FileTable, PartitionLayout
from tests.support import assert_same_rows, make_df, rows


def test_read_near_without_date_column_reads_all_months_of_id_range(spark, tmp_path):
    days = [date(2024, 7, 1), date(2024, 8, 1), None]
    stored_rows = [(hotel, day) for hotel in (1, 2, 15, 25, None) for day in days]
    layouts = PartitionLayout.by_month("day"), PartitionLayout.by_range(
        "hotel_id", 10, 4
    )
    table = FileTable(spark, str(tmp_path), *layouts)
    table.replace(make_df(spark, "hotel_id long, day date", stored_rows))

    def read_partitions(schema, *values):
        return rows(table.read_near(make_df(spark, schema, list(values))))

    expected = [row for row in stored_rows if row[0] in (1, 2, None)]
    assert_same_rows(read_partitions("hotel_id long", (3,), (None,)), expected)
    assert read_partitions("hotel_id long, day date", (11, date(2024, 8, 9))) == [
        (15, days[1])
    ]
    assert_same_rows(read_partitions("other long", (3,)), stored_rows)
    assert read_partitions("hotel_id long") == []


def test_partial_run_prunes_unrelated_range_partitions(spark, sample, tmp_path):
    tables = open_sources(spark, sample)
    serving = serving_table(spark, tables, str(tmp_path))
    priced_df = scope_to_targets(
        serving.read(), filter_priced_hotels(tables["hotels"]), "hotel_id"
    )
    counts_by_hotel = dict(sorted(rows(priced_df.groupBy("hotel_id").count()))[:3])

    target_df = serving.read().filter(F.col("hotel_id").isin(*counts_by_hotel))
    partitions = {
        Path(name).parent.name
        for (name,) in rows(target_df.select(F.input_file_name()))
    }
    other_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name not in partitions
    ]
    assert other_files
    for file in other_files:
        # Corrupt the files in other partitions so that reading any of them fails the run.
        file.write_bytes(b"not a Parquet file")

    totals = publish_prices(
        spark, tables, output=str(tmp_path), hotel_ids=list(counts_by_hotel)
    )
    expected = [(hotel, "update", count) for hotel, count in counts_by_hotel.items()]
    assert_same_rows(rows(totals, "hotel_id", "action", "state_rows"), expected)
