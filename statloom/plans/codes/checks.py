"""Data quality checks for code lists and the series keys that reference them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.codelists import (
    DATASET_CODE,
    DELIVERY_CODE,
    code_entries,
    current_codes,
)
from statloom.operators.id_sets import to_id_sets, id_set_size, union_id_sets
from statloom.operators.joins import skew_safe_join
from statloom.operators.latest import deduplicate_by_key
from statloom.sinks.workspace import materialise
from statloom.sources.tables import read_table_repartitioned, read_table


def codelist_integrity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicate, unlabelled, orphaned and self-referencing codes in each delivery's code lists."""
    lists = read_table(spark, input_dir, "code_lists").select(
        "list_id", "delivery_id", "concept", "codes"
    )
    variants = (
        code_entries(deduplicate_by_key(lists, ["list_id"]))
        .groupBy(*DELIVERY_CODE, "parent_code", "label")
        .count()
    )
    parents = code_entries(lists).select(
        "delivery_id",
        "concept",
        F.col("code").alias("parent_code"),
        F.lit(True).alias("parent_listed"),
    )
    parent = F.col("parent_code")
    return (
        skew_safe_join(
            variants, parents.distinct(), ["delivery_id", "concept", "parent_code"]
        )
        .groupBy(*DELIVERY_CODE)
        .agg(
            F.sum("count").alias("entries"),
            F.count_distinct("label").alias("labels"),
            F.bool_or(F.coalesce("label", F.lit("")) == "").alias("unlabelled"),
            F.bool_or(parent.isNotNull() & F.col("parent_listed").isNull()).alias(
                "orphan"
            ),
            F.bool_or(parent.eqNullSafe(F.col("code"))).alias("own_parent"),
        )
        .where(
            (F.col("entries") > 1)
            | F.col("unlabelled")
            | F.col("orphan")
            | F.col("own_parent")
        )
    )


def codelist_pattern_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each referenced concept, treated as a LIKE pattern, against the code lists in its delivery.

    `_` is a LIKE wildcard, so `s_AREA` also matches `sXAREA`. Such false matches would duplicate rows in a
    loader that joins with LIKE. To avoid testing every pattern against every list, candidates come from an
    equi-join: wildcards have fixed positions in the prefix before the first `%`, so a list's concept must
    equal that prefix once it is truncated and those positions are masked.
    """
    used_concepts = (
        read_table(spark, input_dir, "sdmx_series")
        .select("delivery_id", F.explode("series_key.concept").alias("concept"))
        .dropna()
        .distinct()
        .withColumn("head", F.substring_index("concept", "%", 1))
        .withColumn("shape", F.regexp_replace("head", "[^_]", "."))
    )
    patterns = materialise(used_concepts, "concept-patterns")
    lists = read_table(spark, input_dir, "code_lists").select(
        "delivery_id", "list_id", F.col("concept").alias("list_concept")
    )
    candidates = (
        lists.distinct()
        .join(patterns.select("delivery_id", "shape").distinct(), "delivery_id")
        .withColumn("head", _apply_mask(F.col("list_concept"), F.col("shape")))
        .join(patterns, ["delivery_id", "shape", "head"])
    )
    pattern = F.replace("concept", F.lit("\\"), F.lit("\\\\"))
    is_exact = F.col("list_concept") == F.col("concept")
    return candidates.where(F.like("list_concept", pattern)).select(
        "delivery_id", "concept", "list_id", "list_concept", is_exact.alias("is_exact")
    )


def concept_per_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the most frequent concept per dataset and key position, with mismatch counts.

    Reading keys by position is safe where `stray_entries` is 0. Ties go to the concept that sorts first.
    """
    position_key = ["dataset_id", "key_pos"]
    records = read_table(spark, input_dir, "sdmx_series").select(
        "record_id",
        "dataset_id",
        "delivery_id",
        F.col("series_key.concept").alias("concepts"),
    )
    entries = union_id_sets(to_id_sets(records)).select(
        "*", F.posexplode("concepts").alias("index", "concept")
    )
    key_entries = entries.dropna().withColumn("key_pos", F.col("index") + 1)
    per_delivery = key_entries.groupBy(*position_key, "concept", "delivery_id").agg(
        F.sum(id_set_size()).alias("count")
    )
    counts = materialise(per_delivery, "key-concepts")
    most_frequent = (
        counts.groupBy(*position_key, "concept")
        .agg(F.sum("count").alias("uses"))
        .groupBy(*position_key)
        .agg(
            F.min_by("concept", F.struct(-F.col("uses"), "concept")).alias("concept"),
            F.count("*").alias("concepts"),
            F.sum("uses").alias("entries"),
            (F.sum("uses") - F.max("uses")).alias("stray_entries"),
        )
    )
    mismatches = (
        counts.join(most_frequent, [*position_key, "concept"], "left_anti")
        .groupBy(*position_key)
        .agg(F.count_distinct("delivery_id").alias("stray_deliveries"))
    )
    return most_frequent.join(mismatches, position_key, "left").fillna(
        {"stray_deliveries": 0}
    )


def member_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each dataset member's record count, presence in the code lists and current label."""
    records = read_table(spark, input_dir, "sdmx_series").select(
        "record_id", "dataset_id", "series_key"
    )
    usage_counts = (
        union_id_sets(to_id_sets(records))
        .select(
            "dataset_id",
            id_set_size().alias("records"),
            F.inline(F.array_distinct("series_key")),
        )
        .dropna()
        .groupBy(*DATASET_CODE)
        .agg(F.sum("records").alias("records"))
    )
    codes = current_codes(
        read_table_repartitioned(spark, input_dir, "code_lists"), "label"
    ).withColumn("listed", F.lit(True))
    return (
        usage_counts.join(codes, DATASET_CODE, "full")
        .fillna({"records": 0, "listed": False})
        .select(*DATASET_CODE, "records", "listed", "label")
    )


def _apply_mask(text: Column, mask: Column) -> Column:
    """Truncate `text` to the length of `mask`, substituting `_` wherever `mask` has one."""
    characters = F.transform(
        F.regexp_extract_all(mask, F.lit("."), 0),
        lambda mask_char, index: F.when(mask_char == "_", mask_char).otherwise(
            text.substr(index + 1, F.lit(1))
        ),
    )
    return F.concat_ws("", characters)
