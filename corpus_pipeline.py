"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, including extra ones. Every stage processes texts of any length without truncation,
treats null text as empty, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.llm.bpe import load_tokenizer
from nightfare.llm.corpus import read_table, sanitize_text
from nightfare.llm.decontamination import TilingSettings, drop_contaminated
from nightfare.llm.queries import build_quality_model
from nightfare.llm.simhash import drop_near_duplicates
from nightfare.llm.substrings import PassageSettings, remove_repeated_passages
from nightfare.session import scratch_scope, stage_for_application


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Empty texts are scored normally, and duplicate rows get the same prediction.
    """
    return build_quality_model(docs, sf_dir).keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows are reduced to one, null ids sort last, and all texts without words form a
    single group.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping each only in the first document that contains it.

    Documents that lose every word are dropped, and ``n_chars`` is recomputed for modified texts.
    Empty texts and rows with a null id are unchanged. Rows that share an id are not deduplicated
    against each other.
    """
    # Rename passthrough columns by position so the operator's count columns cannot overwrite them.
    reserved_cols = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in reserved_cols else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    deduped_df = remove_repeated_passages(docs.toDF(*aliases))
    is_modified = F.col("n_removed") > 0
    if "n_chars" in aliases:
        deduped_df = deduped_df.withColumn(
            "n_chars",
            F.when(is_modified, F.length("text")).otherwise(deduped_df.n_chars),
        )
    filtered_df = deduped_df.filter(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(*aliases).toDF(*docs.columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain half of a benchmark item, or one long contiguous span of it.

    Substring deduplication can leave an item split across several documents, in fragments as short
    as its window. Empty texts are kept, and duplicate rows are kept or dropped together.
    """
    settings = TilingSettings(long_tile=PassageSettings().window_words)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), settings)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether the round trip is lossless.

    Produces one row per input row, including duplicates. Empty texts have no tokens.
    """
    encoded_df = load_tokenizer(spark).round_trip(docs.select("doc_id", "text"))
    return encoded_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text()).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    A stage's temporary data is deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        with scratch_scope():
            docs = stage_for_application(apply_stage(spark, docs, sf_dir))
    return docs
