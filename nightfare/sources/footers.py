"""Aggregates computed from Parquet footer statistics, without scanning any rows."""

import logging
from collections.abc import Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

# Aggregate pushdown needs the V2 Parquet reader. It lacks bucketing, so it gets its own session.
_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def highest_in_footers(
    spark: SparkSession, paths: Sequence[str], column: str
) -> DataFrame | None:
    """Return one row with ``max_<column>``, the maximum of an integer column in files or folders.

    Returns None if the footers cannot provide it: when there are no files, or when a row group has
    no statistics or contains only nulls. The caller must then scan the column.
    """
    if not paths:
        return None
    pushdown_session = spark.newSession()
    settings = spark.conf.getAll | _PUSHDOWN_SETTINGS
    for key, value in settings.items() - pushdown_session.conf.getAll.items():
        # Application-wide configs cannot be set per session, and already apply anyway.
        with suppress(AnalysisException):
            pushdown_session.conf.set(key, value)
    try:
        max_df = pushdown_session.read.parquet(*paths).selectExpr(
            f"bigint(max({column})) AS max_{column}"
        )
        max_df.collect()
    except (Py4JJavaError, PySparkException):
        logger.info("The footers of %s do not give the highest %s", paths[0], column)
        return None
    return max_df
