"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via a lookup table of pieces.

Each distinct word is encoded once. The most frequent words are hot keys when joining back to the documents, so a
bounded number of them use a map-side broadcast join. All other words use a shuffle join, along with their positions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statloom.llm.frames import (
    nest_columns,
    row_wise_arrow_udf,
    to_valid_text,
    unnest_columns,
    unnest_with_fields,
)
from statloom.llm.tokenizer import WordEncoder, broadcast_tokenizer, unpack_token_ids
from statloom.sinks.workspace import materialise, scratch_store

MAX_FREQUENT_WORDS = 1 << 19
MAX_FREQUENT_WORD_LENGTH = 32
# Spark's batch size limit only sees the compressed bytes, so the words decompressed at once need a separate limit.
MAX_WORDS_PER_SLICE = 1 << 17

# `variant` distinguishes different texts that share an id.
_DOCUMENT_KEY = ["doc_key", "variant"]
# Sentinel rank for rare words. Frequent word ranks start at 1.
_RARE_RANK = 0
# Word delimiter for both joins. Other whitespace remains inside the words, where the tokenizer drops it.
_SPACE = " "


def encode(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Replace each full `text` with its token `ids` and their packed form, `tokens`. No special tokens are added.

    Null and empty texts yield no ids. Duplicate rows are kept, and `doc_id` may be null or non-unique. Other columns
    pass through, except existing `ids` and `tokens`. `frequent_words` caps the number of broadcast words and does not
    affect the result.
    """
    spark = documents.sparkSession
    line = F.replace(to_valid_text("text"), F.lit("\n"), F.lit(_SPACE)).alias("line")
    doc_key = F.coalesce("doc_id", F.xxhash64("text")).alias("doc_key")
    nested_df = nest_columns(
        documents, doc_key, F.hash("text").alias("variant"), line, without=["text"]
    )

    with scratch_store(spark, "word-table") as store:
        words_df = store(
            build_word_table(
                nested_df.select("line"), broadcast_tokenizer(spark, tokenizer_path)
            )
        )
        frequent_df = _select_frequent_words(words_df, frequent_words)
        by_rank = frequent_df.toArrow().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        frequent_words_bc, frequent_tokens_bc = (
            spark.sparkContext.broadcast(by_rank[name].combine_chunks())
            for name in ("word", "tokens")
        )

        @F.arrow_udf("array<string>")
        def find_rare_words(lines: pa.Array) -> pa.Array:
            return _rare_words(pc.split_pattern(lines, _SPACE), frequent_words_bc.value)

        occurrences_df = nested_df.select(
            *_DOCUMENT_KEY,
            F.posexplode(find_rare_words("line")).alias("position", "word"),
        )
        # Materialise here to release the join's two shuffles before the next one is written.
        tokens_df = store(
            occurrences_df.join(words_df, "word").select(
                *_DOCUMENT_KEY, "position", "tokens"
            )
        )
        ordered_tokens = F.sort_array(F.collect_set(F.struct("position", "tokens")))[
            "tokens"
        ]
        rare_df = materialise(
            tokens_df.groupBy(*_DOCUMENT_KEY).agg(ordered_tokens.alias("rare_tokens")),
            "rare-words",
        )

    @F.arrow_udf("binary")
    def encode_ranks(lines: pa.Array) -> pa.Array:
        return _encode_word_ranks(
            pc.split_pattern(lines, _SPACE), frequent_words_bc.value
        )

    @F.arrow_udf("ids array<int>, tokens binary")
    def ranks_to_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for ranks, rare_tokens in batches:
            for batch_slice in _split_batch(ranks):
                tokens = _assemble_tokens(
                    ranks[batch_slice],
                    rare_tokens[batch_slice],
                    frequent_tokens_bc.value,
                )
                yield pa.StructArray.from_arrays(
                    [unpack_token_ids(tokens), tokens], ["ids", "tokens"]
                )

    joined_df = nested_df.select(
        "row", *_DOCUMENT_KEY, encode_ranks("line").alias("numbers")
    ).join(rare_df, _DOCUMENT_KEY, "left")
    return unnest_with_fields(joined_df, ranks_to_tokens("numbers", "rare_tokens"))


def build_word_table(lines_df: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Return each distinct `word` in the `line` column, with its `count` and `tokens`."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.split_pattern(batch["line"], _SPACE).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    @F.arrow_udf("binary")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordEncoder(tokenizer_bc.value)
        for words in batches:
            yield pa.array([encoder[word] for word in words.to_pylist()], pa.binary())

    words_df = (
        lines_df.mapInArrow(count_words, "word string, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    return words_df.withColumn("tokens", encode_words(F.col("word").cast("binary")))


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Replace each row's `ids` with the decoded `text`, matching the tokenizer's output with special tokens kept.

    The ids are joined map-side with the output of `build_piece_table`. That table is bounded by the vocabulary size
    and has dense ids, so it is broadcast as one array and indexed within each row; no text is exploded or shuffled.

    Null and empty arrays decode to an empty string, and null and unknown ids are skipped. Duplicate rows are kept.
    Other columns pass through, except an existing `text`.
    """
    tokenizer = Tokenizer.from_str(
        broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path).value
    )
    pieces_by_id = F.sort_array(F.collect_list(F.struct("id", "piece")))["piece"]
    vocabulary = (
        build_piece_table(encoded_df.sparkSession, tokenizer).agg(pieces_by_id).scalar()
    )
    nested_df = nest_columns(
        encoded_df, "ids", vocabulary.alias("vocabulary"), without=["ids"]
    )
    pieces = F.transform("ids", lambda token_id: F.get("vocabulary", token_id))
    return unnest_columns(nested_df, _join_pieces(pieces, tokenizer).alias("text"))


def build_piece_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Return every `id` up to the tokenizer's maximum with its `piece`, which is null for unused ids."""
    ids = range(max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1)
    return spark.createDataFrame(
        pa.table({"id": ids, "piece": list(map(tokenizer.id_to_token, ids))})
    )


def _join_pieces(pieces: Column, tokenizer: Tokenizer) -> Column:
    """Join pieces using the tokenizer's decoder, or with spaces if it has none."""
    if decoder := tokenizer.decoder:
        return row_wise_arrow_udf(
            lambda tokens: decoder.decode(tokens or []), "string"
        )(F.array_compact(pieces))
    return F.concat_ws(" ", pieces)


def _select_frequent_words(words_df: DataFrame, limit: int) -> DataFrame:
    """Select up to `limit` frequent short words, using a histogram of a few hundred buckets to avoid a full sort."""
    short_words_df = words_df.where(F.octet_length("word") <= MAX_FREQUENT_WORD_LENGTH)
    frequency_bucket = F.floor(8 * F.log2("count"))
    cumulative_count = 0
    for bucket, word_count in sorted(
        short_words_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_count += word_count
        if cumulative_count > limit:
            return short_words_df.where(frequency_bucket > bucket)
    return short_words_df


def _lookup_word_ranks(words: pa.Array, frequent_words: pa.Array) -> np.ndarray:
    """Return each word's rank in `frequent_words`. The hash table is built on the batch, the much smaller side."""
    dict_encoded = words.dictionary_encode()
    indices = pc.index_in(frequent_words, dict_encoded.dictionary)
    ranks = np.full(len(dict_encoded.dictionary), _RARE_RANK, "<u4")
    ranks[indices.drop_null().to_numpy()] = np.flatnonzero(indices.is_valid()) + 1
    return ranks[dict_encoded.indices.to_numpy()]


def _rare_words(words: pa.ListArray, frequent_words: pa.Array) -> pa.ListArray:
    """Return the words of each text that are not in `frequent_words`, preserving order."""
    indices = np.flatnonzero(
        _lookup_word_ranks(words.flatten(), frequent_words) == _RARE_RANK
    )
    offsets = np.searchsorted(indices, words.offsets).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, words.flatten().take(indices))


def _encode_word_ranks(words: pa.ListArray, frequent_words: pa.Array) -> pa.Array:
    """Encode each text as compressed word ranks, reducing shuffle size to about two bytes per word."""
    ranks = _lookup_word_ranks(words.flatten(), frequent_words)
    compress = zstandard.ZstdCompressor(level=1).compress
    rank_rows = np.split(ranks, np.cumsum(words.value_lengths().to_numpy())[:-1])
    # Group bytes of the same significance into byte planes for better compression.
    return pa.array(
        [compress(row.view(np.uint8).reshape(-1, 4).T.tobytes()) for row in rank_rows],
        pa.binary(),
    )


def _split_batch(compressed: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into slices of at most `MAX_WORDS_PER_SLICE` words. A longer text gets its own slice."""
    start = word_count = 0
    for index, value in enumerate(compressed.to_pylist()):
        length = zstandard.frame_content_size(value) // 4
        if word_count and word_count + length > MAX_WORDS_PER_SLICE:
            yield slice(start, index)
            start, word_count = index, 0
        word_count += length
    yield slice(start, None)


def _assemble_tokens(
    compressed: pa.Array, rare_tokens: pa.ListArray, frequent_tokens: pa.Array
) -> pa.Array:
    """Merge the tokens of frequent and rare words in each text's original word order."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(value), np.uint8).reshape(4, -1)
        for value in compressed.to_pylist()
    ]
    ranks = np.frombuffer(np.concatenate(planes, axis=1).T.tobytes(), "<u4")
    is_rare = ranks == _RARE_RANK
    indices = (
        np.where(
            is_rare, len(frequent_tokens) + np.cumsum(is_rare, dtype=np.uint32), ranks
        )
        - 1
    )
    word_tokens = pa.concat_arrays([frequent_tokens, rare_tokens.flatten()]).take(
        indices
    )
    offsets = np.cumsum([0, *(plane.shape[1] for plane in planes)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, word_tokens), b"")
