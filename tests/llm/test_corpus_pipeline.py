"""End-to-end pipeline tests on a corpus with injected data quality issues."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from basketlens.llm import queries
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING, kept STRING"


def write_corpus(spark, output_dir, texts, labels, benchmark_items):
    rows = [
        (i, text, None, "web", len(text or ""), "mine", "mine")
        for i, text in enumerate(texts)
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels_df = table(spark, labels, "doc_id BIGINT, toxic INT").selectExpr(
        "*", "1 - toxic AS quality"
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    table(spark, benchmark_items, "item_id BIGINT, text STRING").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_removes_injected_issues_and_keeps_clean_documents(spark, tmp_path):
    # The insult and the password are synthetic test data.
    rng = random.Random(1)
    question = generate_text(rng, 30)
    clean = [generate_text(rng, 80) for _ in range(200)]
    toxic = [
        f"{generate_text(rng, 30)} grobnik {generate_text(rng, 5)} grobnik {generate_text(rng, 30)}"
        for _ in range(30)
    ]
    valid_texts = [
        *clean,
        f"{generate_text(rng, 40)} password=madeup123",
        *EDGE_CASE_TEXTS,
    ]
    texts = [
        *valid_texts,
        *toxic,
        clean[0],
        f"{clean[1]} more",
        f"{generate_text(rng, 50)} {question}",
    ]
    labels = [(i, 0) for i in range(200)] + [
        (len(valid_texts) + i, 1) for i in range(25)
    ]
    chunks = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, labels, [(1, question)])
    ).collect()
    assert {chunk.doc_id for chunk in chunks} == {
        i for i, text in enumerate(valid_texts) if text and text.strip()
    }
    output_text = " ".join(chunk.text for chunk in chunks)
    assert "[REDACTED]" in output_text and "madeup123" not in output_text


def test_cli_writes_sorted_output_and_does_not_overwrite(spark, tmp_path, caplog):
    rng = random.Random(2)
    texts = [generate_text(rng, 500) for _ in range(20)]
    args = [
        write_corpus(spark, tmp_path, [*texts, texts[0]], [], []),
        str(tmp_path / "mix"),
    ]
    with caplog.at_level("INFO", corpus_pipeline.log.name):
        corpus_pipeline.main(args)
        with pytest.raises(SystemExit):
            corpus_pipeline.main(args)
    assert "20 documents are left after the near_duplicates stage" in caplog.text
    chunks = [
        row
        for part in sorted(tmp_path.glob("mix/part-*"))
        for row in pq.read_table(part).to_pylist()
    ]
    positions = [(chunk["slot"], chunk["place"]) for chunk in chunks]
    assert positions == sorted(set(positions))
    assert sum(len(chunk["text"].split()) for chunk in chunks) == 15_000


def test_all_stages_handle_empty_corpus_and_filters_preserve_schema(spark, tmp_path):
    input_dir = write_corpus(spark, tmp_path, [], [], [])
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = [stage(spark, docs_df, input_dir) for _, stage in corpus_pipeline.STAGES]
    assert [result.count() for result in results] == [0] * 5
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])


@pytest.mark.parametrize("texts", [[], [None, "", None]], ids=["no rows", "no words"])
def test_all_queries_handle_corpus_without_text(spark, side_by_side, tmp_path, texts):
    input_dir = write_corpus(
        spark, tmp_path, texts, [(0, 0), (1, 1), (2, 1)], [(1, None)]
    )
    query_fns = [
        queries.secret_scan,
        queries.toxicity_scores,
        queries.benchmark_contamination,
        queries.near_duplicates,
    ]
    query_fns += [queries.repeated_spans, queries.rule_verdicts, queries.source_mix]
    query_fns += [queries.languages, queries.quality_scores]
    assert side_by_side(
        lambda query: len(query(spark, input_dir).toArrow()), query_fns
    ) == [len(texts)] * len(query_fns)
