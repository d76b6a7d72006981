"""A probabilistic suffix tree that is trained once, persisted and reused to score other texts.

The stored tree consists of the per-shard aggregates from training: a ledger of n-gram counts for
each depth, and a ledger of the contexts that passed the divergence test. It stays sharded
regardless of size.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.llm.ledger import LedgerStore
from nightfare.llm.suffix_tree import TreeSettings, descend_tree, estimate_shard_count
from nightfare.session import scratch_scope
from nightfare.sources.files import Folder

_METADATA_FILE = "tree.json"


class StoredTree:
    """A suffix tree loaded from a folder written by `learn`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        folder = Folder(spark, path)
        if not folder.holds(_METADATA_FILE):
            raise FileNotFoundError(f"No tree has been stored in {path}")
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        self.settings = TreeSettings(**metadata["settings"])
        self.train_tokens: int = metadata["train_tokens"]
        self._ledgers = LedgerStore(f"{path}/{metadata['ledgers']}", metadata["shards"])

    @classmethod
    def learn(
        cls, documents: DataFrame, path: str, settings: TreeSettings = TreeSettings()
    ) -> StoredTree:
        """Train a tree on every row's ``text``, parsed as in `score_documents`, and persist it.

        The tree is committed atomically, so a failed job can be retried. An existing tree is
        never overwritten. Empty input produces a tree that scores every text 0.
        """
        spark = documents.sparkSession
        folder = Folder(spark, path)
        attempt_dir = f"ledgers-{uuid.uuid4().hex}"
        if folder.holds(_METADATA_FILE):
            raise FileExistsError(f"{path} holds a tree already")
        num_shards = estimate_shard_count(documents, settings)
        record_ledger = LedgerStore(f"{path}/{attempt_dir}", num_shards).record
        with scratch_scope():
            _, train_tokens = descend_tree(
                documents, F.lit(False), settings, num_shards, num_shards, record_ledger
            )
        metadata = {
            "settings": asdict(settings),
            "train_tokens": train_tokens,
            "shards": num_shards,
            "ledgers": attempt_dir,
        }
        folder.create_text(_METADATA_FILE, json.dumps(metadata))
        return cls(spark, path)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score rows as `score_documents` would if they were held out from the training corpus.

        The output has no ``held_out`` column. Null or empty text is scored as just the end token,
        text is never truncated, and every row is scored regardless of its id. Other columns are
        ignored, and empty input returns no rows.
        """
        ledgers = self._ledgers
        num_buckets = estimate_shard_count(documents, self.settings)
        scores, _ = descend_tree(
            documents,
            F.lit(True),
            self.settings,
            ledgers.shards,
            num_buckets,
            ledgers.consult,
            self.train_tokens,
        )
        return scores.drop("held_out")
