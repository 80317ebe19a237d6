"""Helpers for building small test corpora. All texts, names, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import landed

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row record variant digest key size count words position host template runs result chunks sketch item"
    " evidence vote _key_hash"
).split() + ["odd.name"]


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in `text` with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}at{index}"
    return " ".join(words)


def redact_unique_words(text: str, other_texts: Iterable[str]) -> str:
    """Redact the words in `text` that do not appear in any of `other_texts`."""
    vocabulary = {word for other_text in other_texts for word in other_text.split()}
    return " ".join(
        word if word in vocabulary else "[REDACTED]" for word in text.split(" ")
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "page_id bigint, url string, html string")


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in landed(sample_dir, "documents")}


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with internal names (must be preserved) and `output_cols` (must be overwritten)."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in dict.fromkeys([*INTERNAL_COLUMN_NAMES, *output_cols])
        ),
    )


def assert_columns_preserved(rows: Sequence, *output_cols: str) -> None:
    assert rows
    assert all(
        row[name] == "mine"
        for row in rows
        for name in INTERNAL_COLUMN_NAMES
        if name not in output_cols
    )
