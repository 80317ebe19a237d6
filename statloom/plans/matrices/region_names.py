"""Fuzzy-match manually entered region labels to official region codes, so the two panels can be joined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.regions import normalise_name
from statloom.operators.joins import skew_safe_join
from statloom.operators.latest import keep_earliest
from statloom.operators.matrix import filter_data_rows
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.sources.tables import read_table

MAX_EDIT_DISTANCE = 2


def region_name_matching(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each source's labels to the closest official name within edit distance 2, after normalising both.

    Each distinct label is matched once, with name length as the blocking key. Ties are broken by
    the smallest member key, and unmatched labels are kept.
    """
    labels = (
        filter_data_rows(read_table(spark, input_dir, "sheet_rows"))
        .select("source_id", "row_label")
        .distinct()
    )
    members = read_table(spark, input_dir, "dimension_members").where(
        F.col("dim_role") == "region"
    )
    candidate_lengths = F.sequence(
        F.length("name") - MAX_EDIT_DISTANCE, F.length("name") + MAX_EDIT_DISTANCE
    )
    official_names = with_columns_evaluated_once(
        members, name=normalise_name(F.col("member_name"))
    ).withColumn("length", F.explode(candidate_lengths))
    normalised_labels = with_columns_evaluated_once(
        labels.select("row_label").distinct(), typed=normalise_name(F.col("row_label"))
    )
    candidates = (
        normalised_labels.join(official_names, F.length("typed") == F.col("length"))
        .withColumn("distance", F.levenshtein("typed", "name", MAX_EDIT_DISTANCE))
        .where(F.col("distance") >= 0)
        .select(
            "row_label",
            "distance",
            "member_key",
            F.col("code").alias("region_code"),
            "member_name",
        )
    )
    matches = keep_earliest(candidates, ["row_label"], ["distance", "member_key"])
    return skew_safe_join(labels, matches, ["row_label"]).select(
        "source_id", "row_label", "region_code", "member_name", "distance"
    )
