"""Tests that compare bottom-k sketches with the exact sets they approximate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from statloom.llm.fingerprints import (
    SHINGLES_PER_PART,
    SKETCH_SIZE,
    estimate_containment,
    estimate_distinct_count,
    merge,
    merge_sketches_by,
    estimate_jaccard,
    sketch,
    with_fingerprints,
)
from statloom.llm.queries import document_fingerprints
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)


def compute_sketch_estimates(spark, pairs):
    texts_df = spark.createDataFrame(pairs, "a string, b string")
    sketch_rows = texts_df.select(
        *(sketch(F.col(name)).alias(name) for name in "ab")
    ).collect()
    a, b = F.col("a"), F.col("b")
    sketches_df = spark.createDataFrame(sketch_rows, "a array<bigint>, b array<bigint>")
    return [
        tuple(row)
        for row in sketches_df.select(
            estimate_jaccard(a, b),
            estimate_containment(a, b),
            estimate_distinct_count(a),
        ).collect()
    ]


def test_sketch_contains_smallest_hashes_of_full_text(spark):
    words = generate_text(1, 3 * SHINGLES_PER_PART + 7).split()
    shingles_df = spark.createDataFrame(
        [words[start : start + 5] for start in range(len(words) - 4)]
    )
    hashes = sorted(
        {value for (value,) in shingles_df.select(F.xxhash64("*")).collect()}
    )
    text = F.lit(" \n".join(words).upper())
    assert spark.range(1).select(sketch(text), sketch(text, 99_999)).first() == (
        hashes[:SKETCH_SIZE],
        hashes,
    )


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        ("a b c d e f g", "b c d e f g h i"),
        ("a b", "A\tB"),
        ("a b", "a b c"),
        (None, ""),
        ("", "a"),
    ]
    assert compute_sketch_estimates(spark, pairs) == [
        (2 / 5, 2 / 3, 3),
        (1, 1, 1),
        (0, 0, 1),
        (1, None, 0),
        (0, None, 0),
    ]


def test_estimates_are_unbiased_for_large_sets(spark):
    pairs = [
        (
            f"{generate_text(n, 500)} {generate_text(n + 100, 504)}",
            generate_text(n + 100, 1504),
        )
        for n in range(80)
    ]
    assert np.mean(compute_sketch_estimates(spark, pairs), axis=0) == pytest.approx(
        [1 / 4, 1 / 2, 1000], rel=0.08
    )


def test_merged_partial_sketches_match_full_sketch(spark, cluster_like):
    words = generate_text(2, 2000).split()
    rows = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2000, 100)
    ] + [(1, None), (None, "")]
    partial_sketches_df = with_fingerprints(create_documents_df(spark, rows))
    half_sketches = (
        sketch(F.lit(" ".join(half))) for half in (words[:1004], words[1000:])
    )
    full_sketch, merged_sketch = (
        spark.range(1)
        .select(sketch(F.lit(" ".join(words))), merge(*half_sketches))
        .first()
    )
    assert merged_sketch == full_sketch
    assert dict(merge_sketches_by(partial_sketches_df, ["doc_id"]).collect()) == {
        1: full_sketch,
        None: [],
    }


def test_fingerprints_sample_documents_without_python_udfs(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    result_df = document_fingerprints(spark, sample_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert len(
        {(texts[row.doc_id], row.fingerprint) for row in result_df.collect()}
    ) == len(set(texts.values()))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, None), (1, None), (None, " "), (2, "one")]
    actual = with_fingerprints(
        with_conflicting_columns(create_documents_df(spark, rows), "fingerprint")
    ).collect()
    assert [(len(row.fingerprint), row.n_shingles) for row in actual] == [
        (0, 0),
        (0, 0),
        (0, 0),
        (16, 1),
    ]
    assert_columns_preserved(actual, "sketch")
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []
