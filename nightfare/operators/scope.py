"""Map rows to hotels and filter them to a job's target hotels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation

from nightfare.functions.columns import aliased_exprs, all_not_null
from nightfare.operators.bloom import BloomFilter
from nightfare.operators.skew import (
    get_max_broadcast_rows,
    get_max_group_rows,
    get_shuffle_partitions,
)
from nightfare.session import OnceCache, stage, stage_in_buckets

# About three years of nights.
_ROWS_PER_HOTEL = 1000
# Smaller buckets do not justify the overhead of a separate task.
_MIN_HOTELS_PER_BUCKET = 25
# A company's log is replicated for at most this many hotels before it is aggregated.
_SMALL_COMPANY_MAX_HOTELS = 8


def rename_hotel_key(hotels: DataFrame) -> DataFrame:
    """Rename ``id`` to ``hotel_id`` to match the join key in the other tables."""
    return hotels.withColumnRenamed("id", "hotel_id")


def filter_priced_hotels(hotels: DataFrame) -> DataFrame:
    """Keep hotels that have a room type configured for pricing."""
    return hotels.filter(all_not_null("room_type_id"))


class Portfolio:
    """A set of hotels, with size statistics computed once and reused across a job's joins."""

    def __init__(self, hotels: DataFrame) -> None:
        self.hotels = hotels
        self._once = OnceCache()

    @classmethod
    def of(cls, hotels: DataFrame | Portfolio) -> Portfolio:
        return hotels if isinstance(hotels, cls) else cls(hotels)

    @property
    def size(self) -> int:
        return self._once("sizes", self._measure)["hotels"] or 0

    @property
    def largest_company(self) -> int:
        """The maximum number of hotels in a single company."""
        return self._once("sizes", self._measure)["sisters"] or 0

    @property
    def can_be_broadcast(self) -> bool:
        return self.size <= get_max_broadcast_rows(self.hotels)

    @property
    def joins_in_place(self) -> bool:
        """Whether `join_hotels` runs without a shuffle and with low fan-out."""
        max_fanout = min(_SMALL_COMPANY_MAX_HOTELS, _get_hotels_per_chunk(self.hotels))
        return self.can_be_broadcast and self.largest_company <= max_fanout

    def sift(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Pre-filter rows to those that match a hotel on ``keys``, without a shuffle.

        Portfolios too large to broadcast use a Bloom filter, which allows false positives. For an
        exact result, join the hotels afterwards or use `scope_to_targets`.
        """
        target_keys = rename_hotel_key(self.hotels).selectExpr(*keys)
        if self.can_be_broadcast:
            return rows.join(
                target_keys.hint("broadcast"), list(keys), "semi"
            ).selectExpr(*rows.columns)
        return rows.filter(
            self._once(
                keys, lambda: BloomFilter(target_keys, self.size)
            ).might_contain()
        )

    def in_buckets(self, rows: DataFrame) -> DataFrame:
        """Stage rows bucketed by ``hotel_id``, co-partitioned with all others staged this way.

        Rebalancing splits the write of a bucket skewed by one hotel across several tasks.
        """
        return self.kept_in_buckets(rows.hint("rebalance", self._buckets(), "hotel_id"))

    def kept_in_buckets(self, rows: DataFrame) -> DataFrame:
        """Like `in_buckets` but without a shuffle, for rows already partitioned by bucket."""
        return stage_in_buckets(rows, "hotel_id", self._buckets())

    def _buckets(self) -> int:
        return min(
            math.ceil(self.size / _MIN_HOTELS_PER_BUCKET) or 1,
            get_shuffle_partitions(self.hotels),
        )

    def _measure(self) -> dict[str, int | None]:
        observation = Observation()
        metrics = aliased_exprs(
            hotels="sum(count)", sisters="max(if(company_id IS NULL, 0, count))"
        )
        company_counts = (
            self.hotels.groupBy("company_id").count().observe(observation, *metrics)
        )
        company_counts.write.save(format="noop", mode="append")
        return observation.get


def scope_to_targets(
    rows: DataFrame, hotels: DataFrame | Portfolio, *keys: str
) -> DataFrame:
    """Keep rows that match a target hotel on ``keys`` (hotel, company or room type id).

    The result is exact for any number of hotels, and rows are pre-filtered before any shuffle.
    """
    portfolio = Portfolio.of(hotels)
    prefiltered = portfolio.sift(rows, *keys)
    if portfolio.can_be_broadcast:
        return prefiltered
    target_keys = rename_hotel_key(portfolio.hotels).selectExpr(*keys)
    return prefiltered.join(target_keys.hint("merge"), list(keys), "semi").selectExpr(
        *rows.columns
    )


def attach_hotel(rows: DataFrame, hotels: DataFrame | Portfolio) -> DataFrame:
    """Fan out each company's rows to its hotels, replacing ``company_id`` with ``hotel_id``.

    Hotels in the same company share its metrics, so jobs compute per company and call this last.
    """
    return join_hotels(rows, hotels).drop("company_id")


def join_hotels(rows: DataFrame, hotels: DataFrame | Portfolio) -> DataFrame:
    """Join each row to every hotel of its company, adding ``hotel_id`` as the first column.

    Spark sizes tasks by input rather than output. If any company has very many hotels, the join is
    salted: hotels are hashed into chunks and rows are replicated per chunk to spread the fan-out.
    """
    portfolio = Portfolio.of(hotels)
    company_hotels = portfolio.hotels.selectExpr("id AS hotel_id", "company_id")
    company_hotels = company_hotels.filter(all_not_null("company_id"))
    chunk_size = _get_hotels_per_chunk(rows)
    if portfolio.largest_company <= chunk_size:
        company_hotels = (
            company_hotels.hint("broadcast")
            if portfolio.can_be_broadcast
            else company_hotels
        )
        return rows.join(company_hotels, "company_id").selectExpr(
            "hotel_id", *rows.columns
        )

    chunk_counts = stage(
        company_hotels.groupBy("company_id").agg(
            *aliased_exprs(lots=f"ceil(count(*) / {chunk_size})")
        )
    )
    salted_hotels = company_hotels.join(chunk_counts, "company_id").selectExpr(
        "*", "pmod(xxhash64(hotel_id), lots) AS lot"
    )
    replicated_rows = rows.join(chunk_counts, "company_id").selectExpr(
        "*", "explode(sequence(0, lots - 1)) AS lot"
    )
    join_keys = ["company_id", "lot"]
    joined = replicated_rows.repartition(get_shuffle_partitions(rows), *join_keys).join(
        salted_hotels.hint("shuffle_hash"), join_keys
    )
    return joined.selectExpr("hotel_id", *rows.columns)


def _get_hotels_per_chunk(rows: DataFrame) -> int:
    return max(get_max_group_rows(rows) // _ROWS_PER_HOTEL, 1)
