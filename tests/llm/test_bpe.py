"""Tests that compare BPE encoding and decoding with the tokenizers library run on full texts."""

import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders

from statloom.llm.bpe import (
    MAX_WORDS_PER_SLICE,
    _assemble_tokens,
    _split_batch,
    _encode_word_ranks,
    _rare_words,
    decode,
    encode,
)
from statloom.llm.queries import token_round_trip
from statloom.llm.tokenizer import (
    DEFAULT_VOCABULARY,
    WordEncoder,
    pack_token_ids,
    broadcast_tokenizer,
)
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, override_spark_conf

TOKENIZER_JSON = Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_text(
    encoding="utf-8"
)
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = WordEncoder(TOKENIZER_JSON)
FRAGMENTS = [*" \n\t\x0b\x1c\x85\u00a0.,!'&<|>1aJIΣß😀\0", "\u030c", "\u0307"]
FRAGMENTS += ["'S", "The", "<|endoftext|>", "ENDOFTEXT"]


def encode_with_reference(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text())
@hypothesis_settings(max_examples=2000, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(text):
    assert ENCODER.encode(text.encode()) == pack_token_ids(encode_with_reference(text))


def test_characters_bypassing_normalizer_match_reference():
    text = " ".join(f"{char} {char * 2}, a{char}B." for char in map(chr, range(0x600)))
    assert ENCODER.encode(text.encode()) == pack_token_ids(encode_with_reference(text))


def test_sample_round_trip_digests_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in load_sample_texts(sample_dir).items():
        ids = encode_with_reference(text)
        decoded = REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(pack_token_ids(ids)).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    assert_same_rows(token_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("frequent_words", [0, 300])
def test_edge_cases_match_reference_with_and_without_broadcast_words(
    spark, cluster_like, frequent_words
):
    texts = [
        None,
        "",
        "  \n ",
        "It's<|endoftext|>a  B\r\nJ\u030c 😀😀",
        "x" * 5000 + " y",
        generate_text(1, 30_000),
        "the " * 99,
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, "other text"),
        (None, texts[3]),
        (None, "no id"),
        (0, "no id"),
    ]
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        encoded_df = encode(
            with_conflicting_columns(create_documents_df(spark, rows), "tokens"),
            frequent_words=frequent_words,
        )
        encoded_rows = encoded_df.collect()
        decoded_rows = decode(encoded_df).collect()
    assert_same_rows(
        [(row.doc_id, row.ids) for row in encoded_rows],
        [(doc_id, encode_with_reference(text)) for doc_id, text in rows],
    )
    assert all(row.tokens == pack_token_ids(row.ids) for row in encoded_rows)
    expected = [
        (
            doc_id,
            REFERENCE_TOKENIZER.decode(
                encode_with_reference(text), skip_special_tokens=False
            ),
        )
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.text) for row in decoded_rows], expected)
    assert_columns_preserved(decoded_rows)


def test_compact_batch_with_many_words_is_split_into_bounded_slices():
    lengths = [2 * MAX_WORDS_PER_SLICE, *[MAX_WORDS_PER_SLICE // 4] * 9, 1]
    words = pa.array(
        [
            ["the"] * (length - 1) + [f"rare{index}"]
            for index, length in enumerate(lengths)
        ]
    )
    ranks = _encode_word_ranks(words, pa.array(["the"]))
    rare_tokens = _rare_words(words, pa.array(["the"])).cast(pa.list_(pa.binary()))
    slices = list(_split_batch(ranks))
    assert ranks.nbytes < 10_000
    assert [lengths[row_slice] for row_slice in slices] == [
        lengths[:1],
        lengths[1:5],
        lengths[5:9],
        lengths[9:],
    ]
    actual = [
        text.as_py()
        for row_slice in slices
        for text in _assemble_tokens(
            ranks[row_slice], rare_tokens[row_slice], pa.array([b"the"])
        )
    ]
    assert actual == ["".join(text).encode() for text in words.to_pylist()]


def test_tokens_stay_aligned_with_rows_across_slices(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 3)} {'a ' * (MAX_WORDS_PER_SLICE // 3)}{generate_text(-doc_id, 3)}",
        )
        for doc_id in range(1, 6)
    ]
    encoded_df = encode(
        create_documents_df(spark, rows).coalesce(1), frequent_words=1
    ).select("doc_id", "tokens")
    assert_same_rows(
        encoded_df,
        [
            (doc_id, pack_token_ids(encode_with_reference(text)))
            for doc_id, text in rows
        ],
    )


def test_decode_skips_unknown_ids_and_applies_decoder(spark, cluster_like, tmp_path):
    tokenizer = Tokenizer.from_str(TOKENIZER_JSON)
    tokenizer.decoder = decoders.BPEDecoder()
    tokenizer.save(str(tmp_path / "decoding.json"))
    rows = [([60_000, *encode_with_reference("some words"), None],), (None,), ([-1],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    assert [row.text for row in decode(ids_df).collect()] == [
        "some</w> words</w>",
        "",
        "",
    ]
    assert [
        row.text for row in decode(ids_df, str(tmp_path / "decoding.json")).collect()
    ] == ["some words", "", ""]


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        broadcast_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(create_documents_df(spark, []))).collect() == []
