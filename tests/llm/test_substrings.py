"""Tests for content-defined chunking and the removal of injected duplicate passages."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from statloom.llm.frames import BROADCAST_BYTES_SETTING
from statloom.llm.queries import deduplicated_passages
from statloom.llm.substrings import (
    _GEAR_TABLE,
    CHUNK_WINDOW_RADIUS,
    chunk_bounds,
    remove_repeated_passages,
)
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, override_spark_conf


def split_into_chunks(text: bytes) -> list[bytes]:
    bounds = chunk_bounds(text)
    return [text[start:end] for start, end in zip(bounds, bounds[1:])]


@given(
    st.binary(max_size=400)
    | st.integers(0, 99).map(lambda seed: generate_text(seed, 80).encode())
    | st.binary(max_size=CHUNK_WINDOW_RADIUS).map(lambda pattern: pattern * 100)
)
def test_chunk_boundaries_are_local_minima_of_rolling_gear_hash(text):
    hashes, rolling_hash = [], 0
    for byte in text:
        hashes.append(
            rolling_hash := ((rolling_hash << 1) + int(_GEAR_TABLE[byte])) % 2**16
        )
    bounds = [0]
    for pos in range(CHUNK_WINDOW_RADIUS, len(text) - CHUNK_WINDOW_RADIUS):
        left_min = min(hashes[pos - CHUNK_WINDOW_RADIUS : pos])
        right_min = min(hashes[pos + 1 : pos + CHUNK_WINDOW_RADIUS + 1])
        if hashes[pos] <= min(left_min, right_min) and (
            hashes[pos] < left_min or pos - bounds[-1] >= CHUNK_WINDOW_RADIUS
        ):
            bounds.append(pos)
    assert chunk_bounds(text).tolist() == [*bounds, len(text)]


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 3000).encode()
    assert (
        len(
            set(split_into_chunks(text))
            - set(
                split_into_chunks(b"shifted " + text[:9000] + b"inserted" + text[9000:])
            )
        )
        <= 5
    )


def test_removes_exact_duplicate_spans_and_keeps_first_occurrence(spark):
    rows, expected = [], []
    for seed in range(300):
        passage = generate_text(seed, 51)
        for copy_idx in range(3):
            doc_id = 3 * seed + copy_idx
            prefix = f"{generate_text(1000 + doc_id, 5 + doc_id % 30)}{doc_id}"
            suffix = f"{doc_id}{generate_text(2000 + doc_id, 20)}"
            rows.append((doc_id, f"{prefix} {passage}\n{suffix}"))
            spans = (
                [(len(prefix) + 1, len(prefix) + 1 + len(passage))] if copy_idx else []
            )
            expected.append(
                (
                    doc_id,
                    f"{prefix} \n{suffix}" if copy_idx else rows[-1][1],
                    spans,
                    len(passage) * bool(copy_idx),
                )
            )
    actual = remove_repeated_passages(
        create_documents_df(spark, reversed(rows))
    ).collect()
    assert_same_rows(
        [
            (*row[:2], list(map(tuple, row.removed)), row.removed_chars)
            for row in actual
        ],
        expected,
    )


def test_deduplicates_consecutive_phrase_repeats_of_varying_lengths(spark):
    rows = []
    for phrase in [
        "a",
        "spam",
        "ñu",
        "buy it now",
        "one two three four five",
        *(generate_text(seed, 1) for seed in range(40)),
    ]:
        for copy_idx, min_words in enumerate([90, 51, 137, 5000]):
            doc_id, repeated_text = len(rows), " ".join(
                [phrase] * -(-min_words // len(phrase.split()))
            )
            prefix = f"{generate_text(1000 + doc_id, 9)}{doc_id}"
            suffix = f"{doc_id}{generate_text(2000 + doc_id, 9)}"
            rows.append(
                (
                    doc_id,
                    f"{prefix} {repeated_text} {suffix}",
                    f"{prefix}{'' if copy_idx else ' ' + phrase}  {suffix}",
                )
            )
    result_df = remove_repeated_passages(
        create_documents_df(spark, [row[:2] for row in rows])
    )
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(doc_id, expected_text) for doc_id, _, expected_text in rows],
    )


def test_words_removed_from_sample_documents_are_within_ngram_bounds(spark, sample_dir):
    deduplicated_texts = {
        row.doc_id: row.text
        for row in deduplicated_passages(spark, sample_dir).collect()
    }
    seen_passages, seen_trigrams = set(), set()
    for doc_id, text in sorted(load_sample_texts(sample_dir).items()):
        words = text.split()
        passages = [
            tuple(words[start : start + 50]) for start in range(len(words) - 49)
        ]
        must_remove, may_remove = np.zeros((2, len(words)), bool)
        for start, passage in enumerate(passages):
            must_remove[start : start + 50] |= passage in seen_passages
        seen_passages.update(passages)
        for start, trigram in enumerate(zip(words, words[1:], words[2:])):
            may_remove[start : start + 3] |= trigram in seen_trigrams
            seen_trigrams.add(trigram)
        assert (
            0.98 * must_remove.sum()
            <= len(words) - len(deduplicated_texts[doc_id].split())
            <= may_remove.sum()
        )


def test_handles_edge_case_rows(spark, cluster_like):
    text = generate_text(1, 80)
    short_text = generate_text(2, 30)
    long_text = generate_text(3, 150_000)
    unspaced_text = generate_text(4, 400, "一二三四五六七八九十😀").replace(" ", "")
    accented_text = generate_text(5, 60, ["é", "ñu", "ß", "ça", "ør", "ü", "😀"])
    cases = [
        (1, text, text),
        (1, text, text),
        (None, text, text),
        (2, text, ""),
        (3, None, None),
        (4, "", ""),
        (5, short_text, short_text),
        (6, short_text, short_text),
        (7, f"{long_text} 1 {long_text}", f"{long_text} 1 "),
        (8, unspaced_text, unspaced_text),
        (9, unspaced_text, ""),
        (10, f"xé {accented_text} èx", f"xé {accented_text} èx"),
        (11, f"yũ {accented_text} éy", "yũ  éy"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in cases]), "removed"
    )
    with override_spark_conf(spark, {BROADCAST_BYTES_SETTING: "0"}):
        actual = remove_repeated_passages(docs_df).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, expected_text) for doc_id, _, expected_text in cases],
    )
    assert [tuple(row.removed[0]) for row in actual if row.doc_id == 11] == [
        (3, 3 + len(accented_text))
    ]
    assert_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
