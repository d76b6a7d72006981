"""Persisted corpus-wide totals that other blocks can look up later.

A ledger is a Parquet table with one row per shard, holding that shard's packed keys and totals. Far
more blocks may query a ledger than contributed to it, so requests are salted into groups of the
original size and each shard is replicated once per salt.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightfare.llm.arrays import runs, stable_argsort
from nightfare.llm.corpus import shard_id
from nightfare.llm.totals import (
    RESPONSE_SCHEMA,
    explode_requests,
    compress_int_rows,
    rank_frequent_totals,
    unpack,
    join_responses,
    with_totals,
)

_LEDGER_SCHEMA = "shard long, entries binary"


@dataclass(frozen=True)
class LedgerStore:
    """Named ledgers stored in ``folder``. Both methods can be used in place of `with_totals`."""

    folder: str
    shards: int

    def record(
        self,
        blocks: DataFrame,
        requests: DataFrame,
        n_buckets: int,
        name: str,
        total_fn: Callable[..., np.ndarray] = lambda sums: sums,
        rank_thresholds: Sequence[int] = (),
    ) -> DataFrame:
        """Aggregate the requests, save the totals as ledger ``name`` and join them to ``blocks``."""

        def build_ledger_row(shard_requests: pa.Table) -> pa.Table:
            return _aggregate_shard(shard_requests, total_fn)

        grouped_requests = (
            explode_requests(requests)
            .repartition(self.shards, "shard")
            .groupBy("shard")
        )
        grouped_requests.applyInArrow(build_ledger_row, _LEDGER_SCHEMA).write.parquet(
            f"{self.folder}/{name}"
        )
        return with_totals(blocks, requests, n_buckets, name, total_fn, rank_thresholds)

    def consult(
        self,
        blocks: DataFrame,
        requests: DataFrame,
        n_buckets: int,
        name: str,
        total_fn: Callable[..., np.ndarray] | None = None,
        rank_thresholds: Sequence[int] = (),
    ) -> DataFrame:
        """Look up totals in ledger ``name``. ``total_fn`` is unused, as it was applied on write.

        Requests do not contribute to the totals or own any key. Missing keys get total and rank 0.
        """

        def build_responses(shard_requests: pa.Table, ledger: pa.Table) -> pa.Table:
            return _lookup_totals(shard_requests, ledger, rank_thresholds)

        n_salts = math.ceil(n_buckets / self.shards)
        group_keys = ("shard", "lot")
        ledger = blocks.sparkSession.read.schema(_LEDGER_SCHEMA).parquet(
            f"{self.folder}/{name}"
        )
        grouped_requests, grouped_ledger = (
            df.withColumn("lot", salt)
            .repartition(n_salts * self.shards, *group_keys)
            .groupBy(*group_keys)
            for df, salt in (
                (explode_requests(requests), shard_id(n_salts, "block")),
                (ledger, F.expr(f"explode(sequence(0L, {n_salts - 1}L))")),
            )
        )
        responses = grouped_requests.cogroup(grouped_ledger).applyInArrow(
            build_responses, RESPONSE_SCHEMA
        )
        return join_responses(blocks, responses, n_buckets, name)


def _aggregate_shard(
    requests: pa.Table, total_fn: Callable[..., np.ndarray]
) -> pa.Table:
    """Aggregate a shard's requests into one ledger row with sorted, delta-encoded keys."""
    payloads = list(map(unpack, requests["question"]))
    keys = np.concatenate([payload[0].cumsum() for payload in payloads])
    order = stable_argsort(keys)
    run_starts, _ = runs(keys[order])
    sums = (
        np.add.reduceat(values[order], run_starts)
        for values in np.hstack([payload[1:] for payload in payloads])
    )
    entries = compress_int_rows(
        np.diff(keys[order[run_starts]], prepend=0), total_fn(*sums)
    )
    return pa.table({"shard": requests["shard"][:1], "entries": [entries]})


def _lookup_totals(
    requests: pa.Table, ledger: pa.Table, rank_thresholds: Sequence[int]
) -> pa.Table:
    key_deltas, totals = (
        unpack(ledger["entries"][0]) if len(ledger) else np.empty((2, 0), np.int64)
    )
    keys = key_deltas.cumsum()
    sentinel_index = len(key_deltas)
    # Append an all-zero sentinel entry for keys missing from the ledger.
    columns = (
        keys,
        totals,
        *(rank_frequent_totals(totals, threshold) for threshold in rank_thresholds),
    )
    padded_keys, totals, *rankings = (np.append(column, 0) for column in columns)

    packed_responses = []
    for request in requests["question"]:
        requested_keys = unpack(request)[0].cumsum()
        indices = np.searchsorted(keys, requested_keys)
        indices[padded_keys[indices] != requested_keys] = sentinel_index
        rank_deltas = (np.diff(ranking[indices], prepend=0) for ranking in rankings)
        packed_responses.append(
            compress_int_rows(
                totals[indices], np.zeros(len(requested_keys), bool), *rank_deltas
            )
        )
    responses = pa.array(packed_responses, pa.binary())
    return requests.select(["shard", "block"]).append_column("answer", responses)
