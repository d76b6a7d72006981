"""The source tables of a job, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from os import PathLike

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from nightfare.operators.history import max_version
from nightfare.operators.scope import Portfolio, filter_priced_hotels, scope_to_targets
from nightfare.session import (
    OnceCache,
    materialize,
    enable_skew_join_optimization,
    stage_for_application,
)
from nightfare.sources.footers import highest_in_footers
from nightfare.sources.id_ranges import IdRanges
from nightfare.sources.schemas import DOUBLE, SCHEMAS, SchemaError, check_schema


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of ``df`` to the schema of ``table``, replacing NaN with null.

    Spark sorts NaN above every number and ``coalesce`` does not skip it, so it is normalized once
    here instead of in every downstream operator.
    """
    select_exprs = []
    for field in SCHEMAS[table]:
        expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        if field.dataType == DOUBLE:
            expr = f"nanvl({expr}, NULL)"
        select_exprs.append(f"{expr} AS `{field.name}`")
    return df.selectExpr(*select_exprs)


def read_parquet(spark: SparkSession, folder: str | PathLike, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``, a file or a folder, with the table's declared schema.

    The stored schema is validated first, since Spark would read a missing column as all nulls.
    """
    path = f"{folder}/{table}.parquet"
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        raise SchemaError(
            f"Table {table} cannot be read from {path}: {error}"
        ) from error
    stored_schema = df.schema
    check_schema(table, stored_schema)
    # The Parquet reader widens every accepted type automatically, except for decimals.
    read_fields = [
        (
            stored_schema[f.name]
            if isinstance(stored_schema[f.name].dataType, DecimalType)
            else f
        )
        for f in SCHEMAS[table]
    ]
    # A second read repeats the file listing, so only do it when a type needs widening.
    if any(stored_schema[f.name].dataType != f.dataType for f in read_fields):
        df = spark.read.schema(StructType(read_fields)).parquet(path)
    return conform_to_schema(df, table)


class Sources:
    """A catalog of lazily loaded source tables, accessed by name, as in ``sources["hotels"]``."""

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        find_max_version: Callable[[], DataFrame | None] = lambda: None,
    ) -> None:
        self._open_table = open_table
        self._find_max_version = find_max_version
        self._once = OnceCache()

    def __getitem__(self, table: str) -> DataFrame:
        return self._once(table, lambda: self._open_table(table))

    @property
    def portfolio(self) -> Portfolio:
        """The hotel portfolio, cached so that all steps on these sources share its statistics."""
        return self._once(Portfolio, lambda: Portfolio(self["hotels"]))

    def sifted(self, table: str) -> DataFrame:
        """Return the prefiltered table, which may still contain some rows of out-of-scope hotels.

        This never shuffles. Use it in steps that aggregate a log first and then join the hotels.
        """
        return self[table]

    def max_version(self) -> DataFrame:
        """Return one row with the maximum version of the full history, regardless of scoping.

        The history is scanned only if the storage layer cannot provide the value.
        """
        return self._find_max_version() or max_version(self["price_history"])

    def with_max_version(
        self, find_max_version: Callable[[], DataFrame | None]
    ) -> Sources:
        """Return sources with a faster `max_version` lookup, which may return None to fall back."""
        return Sources(self.__getitem__, find_max_version)

    def replace(self, **tables: DataFrame) -> Sources:
        """Return these sources with some tables overridden by the given DataFrames."""
        updated = Sources(
            lambda table: tables[table] if table in tables else self[table]
        )
        return (
            updated
            if "price_history" in tables
            else updated.with_max_version(self.max_version)
        )

    def copied(self) -> Sources:
        """Return sources that stage each table on first use, giving a job repeatable reads."""
        return Sources(
            lambda table: stage_for_application(self[table]), self._find_max_version
        )

    def for_priced_hotels(self) -> Sources:
        """Return sources with hotels and snapshots filtered to hotels with a priced room type."""
        return self._once(_PricedSources, lambda: _PricedSources(self))

    def for_hotels(self, hotels: Sequence[int] | DataFrame) -> Sources:
        """Return sources scoped to the given hotels, passed as ids or rows of the hotels table.

        Tables keyed by hotel or company are filtered before any other processing.
        Room types are not filtered, because a hotel or booking may reference another hotel's.
        """
        if not isinstance(hotels, DataFrame):
            pruned = self["hotels"].filter(IdRanges.covering(hotels).condition("id"))
            ids = pruned.sparkSession.createDataFrame(
                pa.table({"id": pa.array(hotels, "int64")})
            )
            hotels = pruned.join(ids, "id", "left_semi")
        keys = {
            name: "hotel_id"
            for name, schema in SCHEMAS.items()
            if "hotel_id" in schema.names
        }
        del keys["room_types"]
        return _ScopedSources(
            self, materialize(hotels), keys | {"snapshots": "company_id"}
        )


class _ScopedSources(Sources):
    """Sources scoped to a subset of hotels. ``keys`` maps each filtered table to its join key."""

    def __init__(
        self, parent: Sources, hotels: DataFrame, keys: Mapping[str, str]
    ) -> None:
        super().__init__(self._narrowed, parent.max_version)
        self._whole = parent
        self._hotels = hotels
        self._keys = keys

    def sifted(self, table: str) -> DataFrame:
        if table not in self._keys:
            return self._hotels if table == "hotels" else self._whole.sifted(table)
        return self.portfolio.sift(self._whole.sifted(table), self._keys[table])

    def _narrowed(self, table: str) -> DataFrame:
        if table not in self._keys:
            return self._hotels if table == "hotels" else self._whole[table]
        return scope_to_targets(
            self._whole.sifted(table), self.portfolio, self._keys[table]
        )


class _PricedSources(_ScopedSources):
    def __init__(self, parent: Sources) -> None:
        super().__init__(
            parent, filter_priced_hotels(parent["hotels"]), {"snapshots": "company_id"}
        )

    def for_priced_hotels(self) -> Sources:
        return self


Source = str | PathLike | Sources


def open_sources(spark: SparkSession, source: Source) -> Sources:
    """Return the tables of ``source``: a folder of Parquet tables or an existing `Sources`.

    Every job starts here, so this also calls `enable_skew_join_optimization` on the session.
    """
    enable_skew_join_optimization(spark)
    if isinstance(source, Sources):
        return source
    find_max = partial(
        highest_in_footers, spark, [f"{source}/price_history.parquet"], "version"
    )
    return Sources(partial(read_parquet, spark, source), find_max)
