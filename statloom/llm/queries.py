"""Queries that apply each operator, with its production parameters, to a full corpus table in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import bpe
from statloom.llm.corpus import read_corpus, read_texts
from statloom.llm.extraction import extract_main_text
from statloom.llm.fingerprints import with_fingerprints
from statloom.llm.identifiers import IDENTIFIER_KINDS
from statloom.llm.language import fit_language_model, identify_languages
from statloom.llm.near_duplicates import find_near_duplicates
from statloom.llm.packing import split_into_pieces, pack_pieces, tokenise
from statloom.llm.quality import fit_log_ratios, score_quality
from statloom.llm.sanitising import sanitise
from statloom.llm.substrings import remove_repeated_passages
from statloom.llm.tokenizer import token_count
from statloom.llm.url_filter import apply_url_rules

# Crawl rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, identifier span digest, full span list and sanitised text."""
    sanitised = sanitise(_read_document_texts(spark, input_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitised.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(
            _listed(filter_spans(*IDENTIFIER_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _listed(F.col("spans"), "kind", "start", "end").alias("spans"),
        "text",
    )


def deduplicated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove previously seen passages of at least 50 words from each document, and report the removed spans."""
    return remove_repeated_passages(_read_document_texts(spark, input_dir)).select(
        "doc_id",
        "text",
        "removed_chars",
        _listed(F.col("removed"), "start", "end").alias("removed_spans"),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents with a word-bigram Jaccard similarity of at least 0.8, and flag the first of each group."""
    return find_near_duplicates(
        _read_document_texts(spark, input_dir), shingle_words=2, threshold=0.8
    )


def page_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify each page's language, using a text model trained on all documents and their `lang` labels."""
    model = fit_language_model(read_texts(spark, input_dir))
    return identify_languages(read_texts(spark, input_dir, "pages"), model)


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return whether `URL_RULES` allow or block each page's URL, along with the matching rule."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_corpus(spark, input_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's fingerprint and estimated number of distinct shingles."""
    return with_fingerprints(_read_document_texts(spark, input_dir)).select(
        "doc_id", "fingerprint", "n_shingles"
    )


def page_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    articles = extract_main_text(read_texts(spark, input_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoded = bpe.encode(_read_document_texts(spark, input_dir), tokenizer_path)
    return bpe.decode(encoded, tokenizer_path).select(
        "doc_id",
        token_count("tokens").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, its score against the trusted documents, and whether it is kept."""
    documents = _read_document_texts(spark, input_dir)
    return score_quality(
        documents, fit_log_ratios(documents, read_trusted_ids(spark, input_dir))
    ).drop("text")


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's token id checksum and its placement in a sequence of at most 2,048 tokens."""
    return build_packing_plan(_read_document_texts(spark, input_dir), tokenizer_path)


def build_packing_plan(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Assign each piece of `documents` to a sequence, replacing its token ids with a checksum."""
    pieces = split_into_pieces(
        tokenise(documents.select("doc_id", "text"), tokenizer_path)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"))


def read_trusted_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return (
        read_corpus(spark, input_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )


def _read_document_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_texts(spark, input_dir).select("doc_id", "text")


def _listed(records: Column, *fields: str) -> Column:
    """Serialise an array of structs to a string, with colons between fields and commas between records."""
    formatted = F.transform(
        records,
        lambda record: F.concat_ws(
            ":", *(record[name].cast("string") for name in fields)
        ),
    )
    return F.array_join(formatted, ",")
