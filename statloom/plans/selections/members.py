"""Resolve the filters of saved selections to dimension members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.sources.selections import read_selections
from statloom.sources.tables import read_table

ROLES = ("region", "type", "month", "year")


def resolve_selected_codes(selections: DataFrame, members: DataFrame) -> DataFrame:
    """Collect each parsed selection's codes into `<role>_codes` and its unmatched filters into `ignored_filters`.

    Array sizes are bounded by the size of the selection's own document.
    """
    group_keys = ["selection_id", "dataset_id", "readable"]
    filters = selections.select(
        *group_keys, F.explode_outer("filters").alias("member_key")
    )
    role = F.col("dim_role")
    return (
        filters.join(members, "member_key", "left")
        .groupBy(*group_keys)
        .agg(
            *(
                F.collect_set(F.when(role == name, F.col("code"))).alias(
                    f"{name}_codes"
                )
                for name in ROLES
            ),
            F.sort_array(
                F.collect_set(F.when(role.isNull(), F.col("member_key")))
            ).alias("ignored_filters"),
        )
    )


def selection_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per filter of each readable selection, with its dimension, member, axis, role and code.

    Filters that don't match the `dimension_member` format are kept, with null `dim_id` and `member_id`.
    """
    selections = read_selections(read_table(spark, input_dir, "selections"))
    filters = selections.select(
        "selection_id",
        "line_ids",
        "column_ids",
        F.posexplode("filters").alias("index", "member_key"),
    ).withColumn("parts", F.split("member_key", "_", 2))
    dimension = F.get("parts", 0)
    member = F.get("parts", 1)
    is_well_formed = (dimension != "") & (member != "")
    axis = F.when(F.array_contains("line_ids", dimension), "line").when(
        F.array_contains("column_ids", dimension), "column"
    )
    return filters.join(
        read_table(spark, input_dir, "dimension_members"), "member_key", "left"
    ).select(
        "selection_id",
        (F.col("index") + 1).alias("filter_pos"),
        F.when(is_well_formed, dimension).alias("dim_id"),
        F.when(is_well_formed, member).alias("member_id"),
        F.when(is_well_formed, axis).alias("axis"),
        "dim_role",
        "code",
    )
