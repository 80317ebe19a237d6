"""Dimension tables built from code lists: label histories and hierarchies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.operators.codelists import (
    DATASET_CODE,
    LIST_ORDER,
    code_entries,
    current_codes,
)
from statloom.operators.hierarchy import ancestor_paths
from statloom.operators.latest import keep_earliest
from statloom.operators.observations import current_observations
from statloom.operators.versions import build_value_versions
from statloom.sinks.parquet import overwrite
from statloom.sinks.workspace import new_shared_folder
from statloom.sources.tables import read_table_repartitioned, read_table

GOODS_CONCEPT = "s_GOODS"


def code_label_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `labels`, an SCD Type 2 dimension with one row per code and label version.

    A delivery that omits a code or its label does not close the current version.
    """
    keys = [*DATASET_CODE, "fetched_at"]
    labelled = code_entries(
        read_table_repartitioned(spark, input_dir, "code_lists")
    ).where(F.col("label").isNotNull())
    snapshots = keep_earliest(
        labelled.select(*keys, *LIST_ORDER, "label"), keys, LIST_ORDER
    )
    history = build_value_versions(snapshots, DATASET_CODE, "fetched_at", "label").drop(
        "previous_value"
    )
    return overwrite(
        history, f"{output_dir or new_shared_folder(spark, 'label-history')}/labels"
    )


def code_hierarchy_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a closure table from each code's latest parent, including self rows and a cycle flag."""
    paths = ancestor_paths(
        current_codes(
            read_table_repartitioned(spark, input_dir, "code_lists"), "parent_code"
        )
    )
    ancestors = paths.select(
        *DATASET_CODE,
        "meets_cycle",
        F.posexplode("path").alias("depth", "ancestor_code"),
    )
    return ancestors.select(*DATASET_CODE, "ancestor_code", "depth", "meets_cycle")


def goods_hierarchy_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up observations across all regions to every level of each dataset's goods classification.

    Observations are pre-aggregated by goods code, so only the aggregates are exploded per ancestor.
    A code missing from the code lists rolls up only to itself.
    """
    goods_lists = read_table_repartitioned(spark, input_dir, "code_lists").where(
        F.col("concept") == GOODS_CONCEPT
    )
    paths = ancestor_paths(current_codes(goods_lists, "parent_code"))
    goods_stats = (
        current_observations(read_table(spark, input_dir, "sdmx_series"))
        .where(F.col("goods_code") != "")
        .groupBy(
            "dataset_id", F.col("goods_code").alias("code"), "type_code", "month_start"
        )
        .agg(
            F.count("*").alias("count"),
            F.sum("value").alias("total"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    return (
        goods_stats.join(paths, ["dataset_id", "code"], "left")
        .withColumn("group_code", F.explode(F.coalesce("path", F.array("code"))))
        .groupBy("dataset_id", "group_code", "type_code", "month_start")
        .agg(
            F.sum("count").alias("observations"),
            (F.sum("total") / F.sum("count")).alias("mean_value"),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
        )
    )
