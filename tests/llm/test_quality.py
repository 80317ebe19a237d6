"""Tests for quality rules against a brute-force reference, and for the likelihood ratio model on held-out labels."""

import os
import re
from collections import Counter

import numpy as np
import pytest

from statloom.llm.corpus import read_texts
from statloom.llm.quality import BUCKETS, fit_log_ratios, score_quality
from statloom.llm.queries import quality_verdicts, read_trusted_ids
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, landed

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_document_metrics_match_reference(spark, sample_dir):
    expected = [
        (doc_id, *compute_expected_metrics(text))
        for doc_id, text in load_sample_texts(sample_dir).items()
    ]
    assert_same_rows(
        quality_verdicts(spark, sample_dir).select("doc_id", *METRIC_COLUMNS), expected
    )


def test_edge_case_metrics_match_reference(spark, cluster_like):
    repeated_phrase = generate_text(1, 12)
    texts = [
        None,
        "",
        " \n\t",
        "a\n\na\n \n \na\r\na",
        "é\u00a0😀 #<>\x1c",
        "x " * 9,
        generate_text(2, 19),
        generate_text(2, 20),
    ]
    texts += [
        f"{repeated_phrase} {generate_text(3, length)} {repeated_phrase}"
        for length in (55, 56)
    ] + [f"{generate_text(4, 200_000)} {repeated_phrase}" * 2]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[7])]
    scored_rows = score_quality(
        with_conflicting_columns(create_documents_df(spark, rows), "kept"),
        np.zeros(BUCKETS),
    ).collect()
    expected = [
        (
            doc_id,
            *compute_expected_metrics(text),
            not compute_expected_metrics(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        [
            [row[name] for name in ("doc_id", *METRIC_COLUMNS, "kept")]
            for row in scored_rows
        ],
        expected,
    )
    assert [compute_expected_metrics(text)[-1] for text in texts[6:10]] == [
        True,
        False,
        True,
        False,
    ]
    assert_columns_preserved(scored_rows)


def test_predicts_held_out_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts_df = read_texts(spark, data_dir)
    model = fit_log_ratios(
        texts_df, read_trusted_ids(spark, data_dir).where("doc_id % 2 = 0")
    )
    scored_by_id = {
        row.doc_id: row for row in score_quality(texts_df, model).drop("text").collect()
    }
    held_out = [
        row
        for row in landed(data_dir, "labels")
        if row["doc_id"] % 2 and not scored_by_id[row["doc_id"]].base_failed
    ]
    for quality in (0, 1):
        predictions = [
            scored_by_id[row["doc_id"]].kept
            for row in held_out
            if row["quality"] == quality
        ]
        assert np.mean(predictions) == pytest.approx(quality, abs=0.03)


def test_model_ignores_partitioning_and_duplicate_or_invalid_trusted_ids(
    spark, cluster_like
):
    texts_df = create_documents_df(
        spark,
        [
            *((doc_id, generate_text(doc_id, 50)) for doc_id in range(30)),
            (None, "a b"),
            (31, None),
        ],
    )
    clean_ids_df, dirty_ids_df = (
        spark.createDataFrame(ids, "doc_id bigint")
        for ids in ([(1,)], [(1,), (1,), (None,), (99,)])
    )
    assert np.array_equal(
        fit_log_ratios(texts_df, clean_ids_df),
        fit_log_ratios(texts_df.repartition(7), dirty_ids_df),
    )


def test_log_ratios_are_zero_without_trusted_documents(spark):
    empty_df = create_documents_df(spark, [])
    assert not fit_log_ratios(create_documents_df(spark, [(1, "a b")]), empty_df).any()
    assert score_quality(empty_df, fit_log_ratios(empty_df, empty_df)).count() == 0
