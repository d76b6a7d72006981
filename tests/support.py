"""Helpers for building small tables and comparing results."""

import math
import re
import uuid
from contextlib import contextmanager
from datetime import date, datetime
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightfare.definitions import load_sql_definition
from nightfare.operators.skew import MAX_BROADCAST_ROWS_SETTING, MAX_GROUP_ROWS_SETTING
from nightfare.sources.catalog import Sources, conform_to_schema
from nightfare.sources.schemas import DATE, SCHEMAS, TIMESTAMP

_SQL_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(schema, records):
    """Build an Arrow table from dicts, parsing ISO dates and times. Missing columns are null."""
    parsers = {DATE: date.fromisoformat, TIMESTAMP: datetime.fromisoformat}

    def parse_value(name, value):
        parser = parsers.get(schema[name].dataType)
        return parser(value) if parser and isinstance(value, str) else value

    records = [
        {name: parse_value(name, value) for name, value in row.items()}
        for row in records
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, ddl, data):
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, values, strict=True)) for values in data]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def table(spark, name, records):
    """Create a source table from dicts, which may omit columns the test does not need."""
    return conform_to_schema(
        spark.createDataFrame(make_arrow_table(SCHEMAS[name], records), SCHEMAS[name]),
        name,
    )


def sources(spark, **records):
    """Create source tables from lists of dicts. Omitted tables are empty."""
    return Sources(lambda name: table(spark, name, records.get(name, [])))


def sort_rows(data):
    """Sort rows into a canonical order, ignoring floating-point noise."""

    def sort_key(row):
        exact_key = [repr(None if isinstance(value, float) else value) for value in row]
        return exact_key, [
            (i, round(v, 6)) for i, v in enumerate(row) if isinstance(v, float)
        ]

    return sorted(map(tuple, data), key=sort_key)


def rows(df, *columns):
    """Collect a DataFrame as tuples, optionally selecting only the given columns."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, including duplicates, within float tolerance."""

    def is_close(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
        return left == right

    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(row) == len(expected_row) and all(
            map(is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


@cache
def defined_result(folder, name):
    """Run a SQL definition in DuckDB on a folder's tables and return its column types and rows."""
    with duckdb.connect() as connection:
        # Load the tables first, because DuckDB relies on Parquet statistics, which exclude NaN.
        for source in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {source} AS FROM '{folder}/{source}.parquet'"
            )
        result = connection.execute(load_sql_definition(name))
        types = {column: str(dtype) for column, dtype, *_ in result.description}
        types = {
            column: _SQL_TYPES.get(dtype, dtype.lower())
            for column, dtype in types.items()
        }
        return types, result.fetchall()


def query_definition_records(folder, name):
    """Return the result rows of a SQL definition as dicts."""
    types, data = defined_result(folder, name)
    return [dict(zip(types, values)) for values in data]


def assert_matches_definition(df, folder, name):
    """Assert that a job's result matches the columns, types and rows of its SQL definition."""
    types, expected = defined_result(folder, name)
    assert dict(df.dtypes) == types
    assert expected, "an empty result would prove nothing"
    assert_same_rows(rows(df, *types), expected)


def get_physical_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    # Capturing stdout from ``explain`` would interleave the plans of concurrent steps.
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "simple")


def assert_scalable_plan(df):
    """Assert no Cartesian or nested loop joins, per-row Python UDFs or unpartitioned windows."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
    ), plan


def override_group_limit(spark, max_rows):
    """Temporarily treat groups of more than ``max_rows`` rows as too large for one task."""
    return settings(spark, {MAX_GROUP_ROWS_SETTING: str(max_rows)})


def override_broadcast_limit(spark, max_rows):
    """Within the block, more rows than this count as too many to broadcast."""
    return settings(spark, {MAX_BROADCAST_ROWS_SETTING: str(max_rows)})


def count_spark_jobs(spark, action):
    """Run an action and count the Spark jobs it triggers across all of its threads."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
