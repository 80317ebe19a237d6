"""Quality filtering with heuristic rules and a likelihood ratio between trusted text and the raw corpus.

Both kinds of text are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023), but with a threshold in place of sampling.
The texts are read twice and never shuffled; the model has a fixed number of buckets.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.llm.frames import (
    nest_columns,
    broadcast_if_small,
    to_utf8_bytes,
    row_wise_arrow_udf,
    unnest_with_fields,
)
from statloom.llm.hashing import window_hashes, word_hashes

BUCKETS = 1 << 16
# Typical text scores around 0 or slightly above, since it makes up most of the raw corpus.
THRESHOLD = -0.25
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Punctuation runs are separate tokens and case is preserved, since both are strong quality signals.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " base_failed boolean, kept boolean, score double"
)


def fit_log_ratios(
    documents: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = BUCKETS,
    prior: float = 8.0,
) -> np.ndarray:
    """Estimate log p(n-gram | trusted) - log p(n-gram | corpus) for each hash bucket, over all `documents`.

    `trusted_ids` holds the `doc_id`s of the target set; null, duplicate and unknown ids are ignored. Each ratio is
    smoothed towards 1 with a pseudocount of `prior` to downweight rare n-grams. If there is no trusted text,
    all log ratios are 0.
    """
    labels = broadcast_if_small(
        trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    texts = (
        documents.select("doc_id", to_utf8_bytes("text").alias("text"))
        .join(labels, "doc_id", "left")
        .drop("doc_id")
    )
    partial_counts = texts.mapInArrow(
        partial(_count_features, buckets), "bucket int, raw bigint, target bigint"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_counts, target_counts = np.zeros((2, buckets))
    raw_counts[totals["bucket"].to_numpy()] = totals["raw"].to_numpy()
    target_counts[totals["bucket"].to_numpy()] = totals["target"].to_numpy()
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + prior) / (expected_counts + prior))


def score_quality(
    documents: DataFrame, log_ratios: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Add quality metrics computed over each row's full `text`, and a `kept` flag.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_symbols` the
    characters in `#*$%&|<>`, `n_dup_lines` the non-blank lines that duplicate an earlier line, and
    `n_repeat_words` the words in 8-word windows that occur more than once. `base_failed` means fewer than
    20 words or over 30% repeated words. `score` is the mean log ratio of the text's n-grams. A row is kept
    if it passes the base rules and scores at least `threshold`.

    Null or empty texts get 0 for every metric and are not kept. Rows are scored independently, so duplicate rows
    get identical results. Other columns pass through unless an output column replaces them.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(log_ratios)
    score_udf = row_wise_arrow_udf(
        lambda text: _score_text(text, model_broadcast.value, threshold),
        _QUALITY_SCHEMA,
    )
    return unnest_with_fields(
        nest_columns(documents, "text"), score_udf(to_utf8_bytes("text"))
    )


def _score_text(text: bytes, log_ratios: np.ndarray, threshold: float) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _count_repeated_words(words)
    base_failed = len(
        words
    ) < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * len(words)
    score = (
        float(log_ratios[_hash_features(text, len(log_ratios))].mean())
        if words
        else 0.0
    )
    return (
        len(words),
        len(text.translate(None, _WHITESPACE + _CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        not base_failed and score >= threshold,
        score,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    hashes = window_hashes(word_hashes(words), REPEAT_WINDOW)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(hashes, duplicate_hashes))
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _hash_features(text: bytes, buckets: int) -> np.ndarray:
    unigrams = word_hashes(_TOKEN.findall(text))
    # Map all consecutive duplicate tokens to one feature, since repeats of any single token are too rare to learn.
    unigrams[1:][unigrams[1:] == unigrams[:-1]] = 1
    return (
        np.concatenate([unigrams, window_hashes(unigrams, 2)]) % np.uint64(buckets)
    ).astype(np.int32)


def _count_features(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate feature counts so that each partition shuffles at most one row per bucket."""
    other_counts, target_counts = np.zeros((2, buckets), np.int64)
    for batch in batches:
        for text, is_trusted in zip(
            batch["text"], batch["trusted"].to_pylist(), strict=True
        ):
            np.add.at(
                target_counts if is_trusted else other_counts,
                _hash_features(text.as_py(), buckets),
                1,
            )
    raw_counts = other_counts + target_counts
    used_buckets = np.flatnonzero(raw_counts).astype(np.int32)
    yield pa.record_batch(
        {
            "bucket": used_buckets,
            "raw": raw_counts[used_buckets],
            "target": target_counts[used_buckets],
        }
    )
