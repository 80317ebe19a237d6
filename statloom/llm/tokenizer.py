"""Support for BPE tokenizers that discard whitespace, which allows each word to be encoded independently.

Token ids are stored as `tokens`: a single binary value of little-endian unsigned 32-bit integers, the format that
training code reads. Spark can measure, slice and hash this value without unpacking it.
"""

import os
import re
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "word_bpe_49k.json"
TOKEN_BYTES = 4

_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 64
_PUNCTUATION = ".,;:!?*#$%&"
# Latin, Greek and Cyrillic letters, none of which combines with its neighbour under any Unicode normalisation form.
_SIMPLE_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a `tokenizers` file to the executors. Defaults to `word_bpe_49k.json` in `$TOKENIZER_DIR`."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")
    encoder = WordEncoder(tokenizer_json)
    if encoder.encode_whole(b" one\ntwo  three") != b"".join(
        map(encoder.encode_whole, (b"one", b"two", b"three"))
    ):
        raise ValueError(
            "this tokenizer encodes white space, so its words can't be encoded one by one"
        )
    return spark.sparkContext.broadcast(tokenizer_json)


def token_count(tokens: Column | str) -> Column:
    """Return the number of token ids in a `tokens` value."""
    return F.floor(F.octet_length(tokens) / TOKEN_BYTES)


def unpack_token_ids(tokens: pa.Array) -> pa.ListArray:
    """Unpack an array of `tokens` values into lists of token ids."""
    values = tokens.to_pylist()
    offsets = np.cumsum([0, *map(len, values)]) // TOKEN_BYTES
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(values), "<i4")
    )


def pack_token_ids(ids: list[int]) -> bytes:
    """Pack token ids into a `tokens` value."""
    return pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict[bytes, bytes]):
    """Maps the UTF-8 bytes of a word to its `tokens`, caching a bounded number of words."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge_letters = self._tokenizer.model.tokenize
        self._spelling = _build_letter_translation(self._tokenizer)
        letters = "".join(map(chr, self._spelling))
        self._simple_word = re.compile(
            f"([{letters}]+)([{_PUNCTUATION}]*)" if letters else "(?!)"
        )
        self._by_spelling: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        should_cache = (
            len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH
        )
        if match := self._simple_word.fullmatch(word.decode()):
            normalised = match[1].translate(self._spelling)
            tokens = self._by_spelling.get(normalised) or pack_token_ids(
                [token.id for token in self._merge_letters(normalised)]
            )
            if should_cache:
                self._by_spelling[normalised] = tokens
            tokens += self[match[2].encode()]
        else:
            tokens = self.encode_whole(word)
        if should_cache:
            self[word] = tokens
        return tokens

    def encode(self, text: bytes) -> bytes:
        """Encode a text as `tokens`, word by word."""
        return self.encode_batch(pa.array([text], pa.string()))[0].as_py()

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as `tokens`. Only the batch's distinct words are converted to Python objects."""
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        tokens = pa.array(
            list(
                map(
                    self.__getitem__,
                    dict_encoded.dictionary.to_numpy(zero_copy_only=False),
                )
            ),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, tokens.take(dict_encoded.indices)),
            b"",
        )

    def encode_whole(self, text: bytes) -> bytes:
        """Encode a text as `tokens` using the full tokenizer pipeline."""
        return pack_token_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )


def _build_letter_translation(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter that doesn't split a word to its output from the normalizer and pre-tokenizer.

    These are the most expensive steps. A word made of such letters can skip them, provided that they also split
    off its trailing punctuation.
    """
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not (
        tokenizer.normalizer
        and tokenizer.pre_tokenizer
        and all("<" in content for content in added_tokens)
    ):
        return {}
    translation_table = {}
    for letter in _SIMPLE_LETTERS:
        normalised = tokenizer.normalizer.normalize_str(f"a{letter}a{_PUNCTUATION}")
        word, *rest = (
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        )
        if rest == [_PUNCTUATION] and word[0] == word[-1] == "a":
            translation_table[ord(letter)] = word[1:-1]
    return translation_table
