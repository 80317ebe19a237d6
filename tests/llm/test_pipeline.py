"""Tests for the corpus pipeline on synthetic documents with known defects. The email address is fictitious."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from statloom.llm.corpus import CORPUS_SCHEMAS
from tests.llm.support import (
    replace_random_words,
    generate_text,
    redact_unique_words,
    with_conflicting_columns,
)
from tests.llm.test_bpe import encode_with_reference


def create_corpus_df(spark, rows):
    rows_with_metadata = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in rows
    ]
    return spark.createDataFrame(rows_with_metadata, CORPUS_SCHEMAS["documents"])


def write_corpus(spark, corpus_dir, rows, trusted=()) -> str:
    create_corpus_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id in trusted], CORPUS_SCHEMAS["labels"]
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 200) for doc_id in range(40)}
    unique_text = generate_text(100, 150)
    duplicate_passage = generate_text(3, 60)
    dirty_docs = {
        50: "too short",
        **{
            doc_id: " | ".join(generate_text(doc_id, 200).split())
            for doc_id in (51, 52)
        },
        53: clean_docs[1],
        54: replace_random_words(clean_docs[2], 1, 2),
        55: f"{unique_text}\n{duplicate_passage}",
        56: f"{generate_text(101, 80)} ann@example.org",
        57: generate_text(4, 100),
    }
    corpus_dir = write_corpus(
        spark,
        tmp_path / "in",
        [*clean_docs.items(), *dirty_docs.items()],
        trusted=range(20),
    )
    pieces = run(spark, corpus_dir, str(tmp_path / "out")).collect()

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}").collect()
        for name, _ in STAGES[:-1]
    ]
    retained_dirty_ids = [
        sorted(row.doc_id for row in rows if row.doc_id in dirty_docs)
        for rows in stage_outputs
    ]
    assert retained_dirty_ids == [
        [53, 54, 55, 56, 57],
        [55, 56, 57],
        [55, 56],
        [55, 56],
    ]
    expected = {
        **clean_docs,
        55: f"{unique_text}\n",
        56: f"{redact_unique_words(generate_text(101, 80), [*clean_docs.values(), unique_text])} [EMAIL]",
    }
    assert {row.doc_id: (row.text, row.n_chars) for row in stage_outputs[-1]} == {
        k: (t, len(t)) for k, t in expected.items()
    }
    assert {row.doc_id: row.length for row in pieces} == {
        doc_id: len(encode_with_reference(expected[doc_id])) + 1 for doc_id in expected
    }


@pytest.mark.parametrize(("number", "remaining"), list(enumerate([4, 5, 6, 6, 6])))
def test_stage_handles_edge_case_rows(spark, tmp_path, number, remaining):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(1, 60)),
        *[(3, generate_text(2, 60))] * 2,
        (4, generate_text(3, 50_000)),
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "kept", "spans", "removed_chars", "length"
    )
    result_df = STAGES[number][1](
        spark, docs_df, write_corpus(spark, tmp_path, rows, trusted=[3, 4])
    )
    if number < len(STAGES) - 1:
        assert result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
    else:
        result_df = result_df.where(F.col("piece") == 0)
    assert len(result_df.collect()) == remaining


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [])).collect() == []
