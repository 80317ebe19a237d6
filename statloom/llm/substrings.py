"""Substring-level deduplication of a corpus using content-defined chunking.

Each text is split at the local minima of a rolling gear hash (Bjørner et al., "Content-dependent chunking for
differential compression, the local maximum approach", 2010). A cut point depends on only a few dozen bytes, so a
passage produces the same chunks regardless of its offset or any earlier insertions. Chunks are deduplicated by
digest. Because a passage rarely starts or ends at a cut point, each run of duplicate chunks is then extended by
comparing it byte by byte with its source text.

In periodic text, where a word or short phrase repeats consecutively, the minimum hashes tie. Such a region is split
into identical chunks, and a match that overlaps it is extended to the region's boundaries.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.llm.frames import (
    nest_columns,
    broadcast_if_small,
    to_utf8_bytes,
    row_wise_arrow_udf,
    unnest_columns,
)
from statloom.llm.hashing import word_hashes
from statloom.operators.joins import skew_safe_join
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.sinks.workspace import Store, materialise, scratch_store

# A cut point has the minimum hash within this many bytes on either side, giving chunks of about 49 bytes.
CHUNK_WINDOW_RADIUS = 24
# Maximum number of bytes to extend a run of chunks by. A longer match would contain more whole chunks.
MAX_EXTENSION = 256
# Text without whitespace is counted as words of this many bytes.
MAX_WORD_BYTES = 32

# With a 16-bit state, the hash covers the last 16 bytes.
_GEAR_TABLE = word_hashes([bytes([value]) for value in range(256)]).astype(np.uint16)
_WORD = re.compile(rb"\S{1,%d}[\x80-\xbf]*" % MAX_WORD_BYTES)
# `variant` distinguishes different texts that share an id.
_DOCUMENT_KEY = ["doc_id", "variant"]
_CLEANED_SCHEMA = (
    "text string, removed array<struct<start bigint, end bigint>>, removed_chars bigint"
)


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove duplicate spans of at least `min_words` words from each `text`.

    The first occurrence, ordered by `doc_id` and then offset, is kept. Only whole words are removed. `removed`
    lists the spans as end-exclusive code point offsets into the original text, and `removed_chars` is their total
    length. A fully duplicated text becomes empty, but its row is kept. A consecutively repeated word or phrase
    counts as a duplicate from its second occurrence, or in full if such a span has occurred before.

    Null texts, empty texts and rows without an id are unchanged. Rows with the same id and text are treated as one
    document and get the same result; different texts that share an id are ordered by hash. Other columns pass
    through unless an output column of the same name replaces them.
    """
    rows = nest_columns(documents, "doc_id", F.hash("text").alias("variant"), "text")
    texts = rows.where(F.col("doc_id").isNotNull()).select(
        *_DOCUMENT_KEY, to_utf8_bytes("text").alias("text")
    )
    with scratch_store(documents.sparkSession, "chunks") as store:
        runs = store(_merge_consecutive_chunks(_find_duplicate_chunks(texts, store)))
        runs_by_doc = materialise(_with_source_context(runs, texts), "repeated-runs")
    clean_udf = row_wise_arrow_udf(
        partial(_remove_repeated_spans, min_words), _CLEANED_SCHEMA
    )
    text_to_clean = F.when(F.col("runs").isNotNull(), to_utf8_bytes("text"))
    cleaned = with_columns_evaluated_once(
        rows.join(runs_by_doc, _DOCUMENT_KEY, "left"),
        cleaned=clean_udf(text_to_clean, "runs"),
    )
    text = F.coalesce("cleaned.text", "text").alias("text")
    return unnest_columns(cleaned, text, "cleaned.removed", "cleaned.removed_chars")


def chunk_bounds(text: bytes) -> np.ndarray:
    """Return the start offset of each chunk, followed by the length of the text."""
    # Compute the gear hash h = (h << 1) + gear[byte] at every offset, doubling the window size in each pass.
    hashes = _GEAR_TABLE.take(np.frombuffer(text, np.uint8))
    for window_size in (1, 2, 4, 8):
        hashes[window_size:] += hashes[:-window_size] << window_size
    # Zero padding keeps cut points away from both ends of the text.
    padding = np.zeros(CHUNK_WINDOW_RADIUS, np.uint16)
    window_min = _sliding_minimum(
        np.concatenate([padding, hashes, padding]), CHUNK_WINDOW_RADIUS
    )
    left_min = window_min[: len(hashes)]
    is_right_min = hashes <= window_min[CHUNK_WINDOW_RADIUS + 1 :]
    cut_points = np.flatnonzero((hashes <= left_min) & is_right_min)
    if (tie_mask := hashes[cut_points] == left_min[cut_points]).any():
        cut_points = np.fromiter(
            _select_cut_points(cut_points.tolist(), tie_mask.tolist(), len(text)),
            np.int32,
        )
    return np.concatenate([[0], cut_points, [len(text)]]).astype(np.int32)


def _select_cut_points(
    minima: list[int], tie_mask: list[bool], text_length: int
) -> Iterator[int]:
    """Yield minima as cut points, skipping ties within `CHUNK_WINDOW_RADIUS` bytes of the last cut or the text's end."""
    last_cut = 0
    for offset, is_tied in zip(minima, tie_mask, strict=True):
        if (
            not is_tied
            or last_cut + CHUNK_WINDOW_RADIUS
            <= offset
            < text_length - CHUNK_WINDOW_RADIUS
        ):
            yield (last_cut := offset)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _chunk_text(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return chunk digests and bounds, merging the interior of each run of identical chunks to leave at most three."""
    bounds = chunk_bounds(text)
    offsets = bounds.tolist() if text else []
    digests = word_hashes(
        [text[start:end] for start, end in zip(offsets, offsets[1:])]
    ).view(np.int64)
    if (equals_next := digests[1:] == digests[:-1]).any():
        interior_indices = (
            np.flatnonzero(equals_next[:-2] & equals_next[1:-1] & equals_next[2:]) + 2
        )
        return np.delete(digests, interior_indices), np.delete(bounds, interior_indices)
    return digests, bounds


def _find_duplicate_chunks(texts: DataFrame, store: Store) -> DataFrame:
    """Return every duplicate chunk, with its first occurrence as `source`.

    The texts are chunked twice: counting digests alone first means that only the few duplicates need ordering.
    """
    chunked = with_columns_evaluated_once(
        texts,
        chunks=row_wise_arrow_udf(
            _chunk_text, "digests array<bigint>, bounds array<int>"
        )("text"),
    )
    chunks = chunked.select(
        *_DOCUMENT_KEY,
        "chunks.bounds",
        F.posexplode("chunks.digests").alias("number", "digest"),
    )
    start, end = (F.get("bounds", F.col("number") + step) for step in (0, 1))
    chunks = chunks.select(
        "digest", *_DOCUMENT_KEY, start.alias("start"), end.alias("end")
    )
    duplicate_digests = store(
        chunks.groupBy("digest").count().where(F.col("count") > 1).select("digest")
    )
    occurrences = store(
        chunks.join(broadcast_if_small(duplicate_digests), "digest", "left_semi")
    )
    position = F.struct(*_DOCUMENT_KEY, "start")
    first_occurrences = occurrences.groupBy("digest").agg(
        F.min(position).alias("source")
    )
    return skew_safe_join(occurrences, first_occurrences, ["digest"], "inner").where(
        position != F.col("source")
    )


def _merge_consecutive_chunks(occurrences: DataFrame) -> DataFrame:
    """Merge chunks into runs where they are contiguous in both their document and their source."""
    alignment_keys = [*_DOCUMENT_KEY, "source_id", "source_variant", "shift"]
    aligned = occurrences.withColumns(
        {
            "source_id": F.col("source.doc_id"),
            "source_variant": F.col("source.variant"),
            "shift": F.col("source.start") - F.col("start"),
        }
    )
    window = Window.partitionBy(*alignment_keys).orderBy("start")
    with_gap_flags = aligned.withColumn(
        "after_gap", F.col("start") > F.lag("end").over(window)
    )
    with_run_ids = with_gap_flags.withColumn(
        "run", F.count_if("after_gap").over(window)
    )
    return with_run_ids.groupBy(*alignment_keys, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


def _with_source_context(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect `runs` per document, each with the bytes `before` and `after` it in its source.

    If the source is the same document, `lag` is the distance back to it in bytes.
    """
    source_keys = ["source_id", "source_variant"]
    referenced_sources = broadcast_if_small(runs.select(*source_keys).distinct())
    source_texts = (
        texts.toDF(*source_keys, "text")
        .join(referenced_sources, source_keys, "left_semi")
        .distinct()
    )
    source_start = F.col("start") + F.col("shift")
    source_end = F.col("end") + F.col("shift")
    before_length = F.least(source_start, F.lit(MAX_EXTENSION))
    before = F.substring("text", source_start - before_length + 1, before_length).alias(
        "before"
    )
    after = F.substring("text", source_end + 1, MAX_EXTENSION).alias("after")
    is_same_document = (F.col("source_id") == F.col("doc_id")) & (
        F.col("source_variant") == F.col("variant")
    )
    run = F.struct(
        "start",
        "end",
        before,
        after,
        F.when(is_same_document, -F.col("shift")).alias("lag"),
    )
    with_context = runs.join(source_texts, source_keys).select(
        *_DOCUMENT_KEY, run.alias("run")
    )
    return with_context.groupBy(*_DOCUMENT_KEY).agg(F.collect_list("run").alias("runs"))


def _remove_repeated_spans(
    min_words: int, text: bytes | None, runs: Sequence[dict] | None
) -> tuple:
    """Return the cleaned text (None if unchanged), the removed spans and their total length."""
    kept_parts = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in _merge_spans(
        sorted(_extend_match(text, **run) for run in runs or ())
    ):
        word_spans = [word.span() for word in _WORD.finditer(text, start, end)]
        if len(word_spans) < min_words or not (
            word_spans := _trim_partial_words(text, word_spans)
        ):
            continue
        kept_parts.append(text[byte_offset : word_spans[0][0]].decode())
        char_start = char_offset + len(kept_parts[-1])
        byte_offset = word_spans[-1][1]
        char_offset = char_start + len(text[word_spans[0][0] : byte_offset].decode())
        removed_spans.append((char_start, char_offset))
    cleaned_text = (
        "".join(kept_parts) + text[byte_offset:].decode() if removed_spans else None
    )
    return cleaned_text, removed_spans, sum(end - start for start, end in removed_spans)


def _extend_match(
    text: bytes, start: int, end: int, before: bytes, after: bytes, lag: int | None
) -> tuple[int, int]:
    """Extend a run while it matches its source, then across periodic regions, which may be longer than in the source."""
    start -= len(
        commonprefix([text[max(start - len(before), 0) : start][::-1], before[::-1]])
    )
    end += len(commonprefix([text[end : end + len(after)], after]))
    if end - start < CHUNK_WINDOW_RADIUS:
        return start, end
    if period := _find_period(text[max(end - 2 * CHUNK_WINDOW_RADIUS, 0) : end][::-1]):
        while end < len(text) and text[end] == text[end - period]:
            end += 1
    if period := _find_period(text[start : start + 2 * CHUNK_WINDOW_RADIUS]):
        region_start = start
        while (
            region_start and text[region_start - 1] == text[region_start - 1 + period]
        ):
            region_start -= 1
        is_source_in_region = lag is not None and start - lag >= region_start
        start = region_start + period if is_source_in_region else region_start
    return start, end


def _find_period(text: bytes) -> int:
    """Return the offset at which the first `CHUNK_WINDOW_RADIUS` bytes recur, or 0 if they don't."""
    return max(text.find(text[:CHUNK_WINDOW_RADIUS], 1), 0)


def _merge_spans(spans: Sequence[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    if not spans:
        return
    merged_start, merged_end = spans[0]
    for start, end in spans:
        if start > merged_end:
            yield merged_start, merged_end
            merged_start = start
        merged_end = max(merged_end, end)
    yield merged_start, merged_end


def _trim_partial_words(
    text: bytes, word_spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Drop the first and last words of a span if they extend beyond it."""
    start, end = word_spans[0][0], word_spans[-1][1]
    starts_mid_word = bool(text[max(start - 1, 0) : start].strip())
    ends_mid_word = bool(text[end : end + 1].strip())
    return word_spans[starts_mid_word : len(word_spans) - ends_mid_word]
