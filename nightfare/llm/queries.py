"""Queries that run each operator on a full table in a data folder and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.llm.bpe import load_tokenizer
from nightfare.llm.collision_search import find_nearest_neighbours
from nightfare.llm.corpus import read_table, normalize_whitespace, sanitize_text
from nightfare.llm.decontamination import flag_contaminated, unchecked_items
from nightfare.llm.licenses import scan_licenses
from nightfare.llm.quality import QualityModel, train_quality_model
from nightfare.llm.simhash import find_near_duplicate_groups
from nightfare.llm.substrings import remove_repeated_passages
from nightfare.llm.suffix_tree import score_documents
from nightfare.llm.url_filter import UrlRule, apply_url_rules

CRAWL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# DuckDB SQL equivalent of ``url_verdicts``.
URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT row_number() OVER () AS line, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), spellings AS (
    SELECT *, host AS name, false AS is_bare FROM urls
    UNION ALL
    SELECT *, regexp_replace(regexp_replace(host, '(?s)^.*@', ''), '[.]?(:[0-9]*)?$', ''), true
    FROM urls
)
SELECT page_id, u.host, u.path, CASE WHEN NOT is_bare THEN r.host || r.path END AS rule,
    coalesce(r.verdict, 'allow') AS verdict
FROM spellings u LEFT JOIN rules r
    ON ends_with('.' || u.name, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (
    PARTITION BY line ORDER BY r.host IS NULL, is_bare, length(r.host || r.path) DESC
) = 1
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 100 == 0), embeddings
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and those removed as 13-word repeats, and hash the remainder."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = normalize_whitespace(sanitize_text())
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def held_out() -> Column:
    """Return whether ``doc_id`` is in the one-third test split. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def build_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train a classifier on ``documents`` using the training-split labels in ``data_dir``."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return train_quality_model(documents, labels.filter(~held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, quality score and predicted label."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = build_quality_model(documents, data_dir).score(documents)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return (
        load_tokenizer(spark)
        .round_trip(documents)
        .select(
            "doc_id",
            F.size("token_ids").cast("long").alias("n_tokens"),
            F.sha2(joined_ids, 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, and which.

    ``unchecked_items`` counts the benchmark items that are too short to check.
    """
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = flag_contaminated(read_table(spark, data_dir, "documents"), benchmark)
    unchecked_count = F.lit(unchecked_items(benchmark).count()).cast("long")
    return flagged.withColumn("unchecked_items", unchecked_count)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and ``CRAWL_RULES`` verdict, which defaults to allow."""
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), CRAWL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice, or a row with a null license if a document has none."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    notices = scanned.select("doc_id", F.inline_outer("notices"))
    return notices.withColumn("differences", F.to_json("differences"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree trained on 80% of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out)
