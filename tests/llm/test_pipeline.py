"""Integration tests for the corpus pipeline stages."""

import pyarrow as pa
import pyarrow.parquet as pq

from corpus_pipeline import STAGES, cut_repeated_passages, drop_benchmark_leaks, run
from nightfare.llm.corpus import read_table
from nightfare.session import stage
from tests.llm.corpora import documents, generate_text, with_clashing_columns
from tests.support import rows


def write_corpus(output_dir, source_dir, docs_table):
    pq.write_table(docs_table, output_dir / "documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{source_dir}/{name}"), output_dir / name)
    return str(output_dir)


def test_each_stage_removes_its_target_content(spark, sample, tmp_path):
    sample_docs = pq.read_table(f"{sample}/documents.parquet")
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    text_by_id = dict(
        zip(sample_docs["doc_id"].to_pylist(), sample_docs["text"].to_pylist())
    )
    high_quality_docs = (
        text_by_id[label["doc_id"]].split() for label in labels if label["quality"]
    )
    # Synthetic data: word-reversed high-quality texts look like prose but overlap no other document.
    first, second, third, *_ = (
        words[::-1] for words in high_quality_docs if 400 < len(words) < 900
    )
    item = pq.read_table(f"{sample}/benchmark.parquet")["text"][0].as_py()
    injected = {
        9001: " ".join(first),
        9002: "BUY!! NOW!! " * 100,
        9003: "  ".join(first),
        9004: " ".join(second + first[:60]),
        9005: " ".join([*third, item.title()]),
    }
    extra_rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in injected.items()
    ]
    extra_rows = pa.Table.from_pylist(
        [*extra_rows, extra_rows[0], {}], sample_docs.schema
    )
    corpus_dir = write_corpus(
        tmp_path, sample, pa.concat_tables([sample_docs, extra_rows])
    )

    docs_df = with_clashing_columns(read_table(spark, corpus_dir, "documents"))
    docs_df, ids_by_stage = (
        docs_df.selectExpr("*", "'mine' AS n_words", "'mine' AS others"),
        [],
    )
    for _, apply_stage in STAGES:
        input_df, docs_df = docs_df, stage(apply_stage(spark, docs_df, corpus_dir))
        ids_by_stage.append(
            sorted(
                doc_id for (doc_id,) in rows(docs_df.filter("doc_id > 9000"), "doc_id")
            )
        )
        assert docs_df.dtypes == input_df.dtypes or apply_stage is STAGES[-1][1]

    assert ids_by_stage[:3] == [
        [9001, 9001, 9003, 9004, 9005],
        [9001, 9004, 9005],
        [9001, 9004, 9005],
    ]
    assert ids_by_stage[3:] == [[9001, 9004]] * 2
    expected_texts = [" ".join(words) for words in (first, second)]
    actual = rows(
        input_df.filter("doc_id > 9000").orderBy("doc_id"), "text", "n_chars", "n_words"
    )
    assert actual == [(text, len(text), "mine") for text in expected_texts]
    assert set(rows(docs_df, "lossless")) == {(True,)} and docs_df.count() > 0.7 * len(
        sample_docs
    )


def test_empty_corpus_produces_no_tokens(spark, sample, tmp_path):
    empty_table = pq.read_table(f"{sample}/documents.parquet").slice(0, 0)
    assert rows(run(spark, write_corpus(tmp_path, sample, empty_table))) == []


def test_drops_benchmark_item_fragmented_by_substring_dedup(spark, tmp_path):
    words = generate_text("item", 60).split()
    benchmark_table = pa.table({"item_id": [1], "text": [" ".join(words)]})
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    excerpts = [words[:20], words[20:40], words, []]
    texts = [
        (i, " ".join([generate_text(i, 80), *excerpt]))
        for i, excerpt in enumerate(excerpts)
    ]
    deduped_df = stage(
        cut_repeated_passages(spark, documents(spark, texts), str(tmp_path))
    )
    assert rows(drop_benchmark_leaks(spark, deduped_df, str(tmp_path))) == texts[3:]


def test_every_stage_handles_empty_and_very_long_texts_and_dotted_column_name(
    spark, sample
):
    sample_df = read_table(spark, sample, "documents")
    high_quality_df = sample_df.join(
        read_table(spark, sample, "labels").filter("quality = 1"), "doc_id"
    )
    # Synthetic data: concatenate the high-quality texts and reverse the word order.
    long_text = " ".join(
        " ".join(text for (text,) in rows(high_quality_df, "text")).split()[::-1]
    )
    edge_cases_df = documents(spark, [(-3, ""), (-2, None), (-1, long_text)])
    docs_df = (
        sample_df.select("doc_id", "text").filter("doc_id < 200").union(edge_cases_df)
    )
    docs_df = stage(docs_df.selectExpr("*", "'x' AS `meta.url`"))
    outputs = {
        name: {
            row[0]: row[1:]
            for row in rows(apply_stage(spark, docs_df, sample))
            if row[0] < 0
        }
        for name, apply_stage in STAGES
    }
    unchanged = {-3: ("", "x"), -2: (None, "x"), -1: (long_text, "x")}
    assert (
        len(long_text) > 500_000 and outputs["quality_classifier"][-1] == unchanged[-1]
    )
    assert (-3 in outputs["quality_classifier"]) == (
        -2 in outputs["quality_classifier"]
    )
    assert outputs["simhash_near_dedup"] == {
        doc_id: unchanged[doc_id] for doc_id in (-3, -1)
    }
    assert (
        outputs["substring_dedup"] == outputs["benchmark_decontamination"] == unchanged
    )
    assert outputs["byte_bpe"][-3] == outputs["byte_bpe"][-2] == ([], 0, True)
    assert outputs["byte_bpe"][-1][-1]
