"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "KEY_",
    "cut",
    "place",
    "digest",
    "fingerprint",
    "root",
    "both",
    "outcome",
)


def documents(spark, records, num_partitions=3):
    return make_df(spark, DOCUMENT_SCHEMA, records).repartition(num_partitions)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def generate_text(seed, num_words, vocab_size=5000):
    """Generate a reproducible sequence of random words that varies by seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")
