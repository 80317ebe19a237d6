"""Corpus table readers. Each table is a `<name>.parquet` file or directory in the input directory."""

from pyspark.sql import DataFrame, SparkSession

from statloom.operators.parsing import ROW_GROUP_BYTES
from statloom.session import estimate_size_bytes

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# These settings don't affect results. They limit Python worker memory and the disk usage of multi-stage jobs.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def apply_text_settings(spark: SparkSession) -> None:
    """Apply any `TEXT_SETTINGS` that are not already set on the session."""
    for name, value in TEXT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def read_corpus(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{input_dir}/{table_name}.parquet"
    )


def read_texts(
    spark: SparkSession, input_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read documents or pages for compute-heavy processing.

    Input consisting of a few small files, which the scan can't split, is repartitioned across all cores.
    """
    apply_text_settings(spark)
    df = read_corpus(spark, input_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if estimate_size_bytes(df) < ROW_GROUP_BYTES and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism)
    return df
