"""Five-stage pipeline from raw documents to packed training sequences. Each stage consumes the previous output.

A stage takes the session, a documents DataFrame and the input directory. All but the last return exactly the columns
of `documents`, recomputing `n_chars` when the text changes; any extra columns are dropped. Empty input produces
empty output. Nulls in `lang`, `source` and `n_chars` do not affect processing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.corpus import read_texts, apply_text_settings
from statloom.llm.near_duplicates import drop_near_duplicates
from statloom.llm.quality import fit_log_ratios, score_quality
from statloom.llm.queries import build_packing_plan, read_trusted_ids
from statloom.llm.sanitising import sanitise
from statloom.llm.substrings import remove_repeated_passages
from statloom.sinks.parquet import overwrite
from statloom.sinks.workspace import new_temp_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or are dissimilar to those labelled high quality.

    Null and empty texts are dropped. Duplicate rows are all kept or all dropped, and `doc_id` may be null.
    """
    docs = _select_document_columns(spark, docs)
    scored_df = score_quality(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, sf_dir))
    )
    return scored_df.where("kept").select(*DOCUMENT_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on five-word shingles), keeping the smallest id.

    Null and empty texts and rows with a null id are kept. Identical rows with a non-null id are reduced to one.
    """
    return drop_near_duplicates(
        _select_document_columns(spark, docs), shingle_words=5, threshold=0.8
    )


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 50 or more words, and drop documents left blank as a result.

    Null and empty texts and rows with a null id pass through unchanged. Duplicate rows get the same result.
    """
    cleaned_df = remove_repeated_passages(_select_document_columns(spark, docs))
    is_modified = F.col("removed_chars") > 0
    return _recompute_char_counts(
        cleaned_df.where(~is_modified | F.col("text").rlike(r"\S")), is_modified
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that reveal them. All rows are kept; null and empty texts are unchanged."""
    return _recompute_char_counts(
        sanitise(_select_document_columns(spark, docs)), F.size("spans") > 0
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row to a sequence. A null or empty text yields one chunk with only the end token."""
    return build_packing_plan(_select_document_columns(spark, docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("repeated_passages", deduplicate_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`. Each output is written as Parquet under the stage name and read back."""
    output_dir = output_dir or new_temp_folder(spark, "corpus-pipeline")
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = overwrite(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    apply_text_settings(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def _recompute_char_counts(docs: DataFrame, is_modified: Column) -> DataFrame:
    n_chars = (
        F.when(is_modified, F.length("text")).otherwise(F.col("n_chars")).cast("bigint")
    )
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)
