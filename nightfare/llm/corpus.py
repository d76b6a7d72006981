"""Spark helpers shared by the operators: table loading, row keys and shard sizing."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.operators.skew import SizedGroups
from nightfare.session import enable_skew_join_optimization

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ID = 2**63 - 1

# Fields are nullable, as when read from Parquet: matching join key types avoid an extra shuffle.
KEY_TYPE = "struct<id: long, text_hash: long>"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet`` from any file system that Spark supports."""
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def configure_session(spark: SparkSession) -> None:
    """Enable skew join optimization and cap the Arrow batch size, unless already configured.

    A task needs about twenty times the size of a text batch in memory. Results are not affected.
    """
    enable_skew_join_optimization(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\t-\r][\t-\r ]*| [\t-\r ]+", " "))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    configure_session(documents.sparkSession)
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def group_by_conversation(turns: DataFrame) -> SizedGroups:
    """Group turns by ``conversation``, a struct that wraps the id to make joins null-safe."""
    configure_session(turns.sparkSession)
    rows = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    return SizedGroups(rows, ["conversation"])


def row_key() -> Column:
    """Build a composite key of id and text hash that sorts by id, nulls last.

    The hash distinguishes documents with duplicate or null ids.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    ).cast(KEY_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def shard_count(total_size: int | None, shard_size: int) -> int:
    """Return the number of shards needed for ``total_size``, with a minimum of one."""
    return max(1, math.ceil((total_size or 0) / shard_size))


def shard_id(num_shards: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a zero-based shard id, so that equal keys share a shard."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_shards))
