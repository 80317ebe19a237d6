"""Build fetch requests: form bodies for saved selections, and new selections for missing data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import MONTH_NAMES, month_sequence
from statloom.operators.joins import skew_safe_join
from statloom.plans.series import series_gaps
from statloom.sources.selections import LIST_FIELDS, read_selections
from statloom.sources.tables import read_table


def selection_request_forms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the URL-encoded form body that a fetcher posts to request each readable selection's slice."""
    selections = read_selections(read_table(spark, input_dir, "selections")).where(
        "readable"
    )
    id_field = _form_fields("id", F.array(F.col("dataset_id").cast("string")))
    list_fields = (
        _form_fields(field, F.col(column)) for column, field in LIST_FIELDS.items()
    )
    return selections.select(
        "selection_id",
        "dataset_id",
        F.concat_ws("&", id_field, *list_fields).alias("form_body"),
    )


def series_gap_selections(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each dataset and year with gaps, build the narrowest selection that refetches all its missing months.

    `json_text` can be saved as a new selection, and `missing_months` counts the series-months it should fill.
    `unrequestable_months` counts the rest, whose region, type, month name or year matches no dimension member.
    If no month is requestable, `json_text` is null, because a selection without filters would request everything.
    """
    month = F.explode(month_sequence(F.col("date_from"), F.col("date_to"))).alias(
        "month_start"
    )
    missing = series_gaps(spark, input_dir).select(
        "dataset_id", "region_code", "type_code", month
    )
    cells = missing.groupBy(*missing.columns).count()
    codes = {
        "region": F.col("region_code"),
        "type": F.col("type_code"),
        "month": F.element_at(F.lit(list(MONTH_NAMES)), F.month("month_start")),
        "year": F.year("month_start").cast("string"),
    }
    members = read_table(spark, input_dir, "dimension_members")
    for role, code in codes.items():
        keys = (
            members.where(F.col("dim_role") == role)
            .groupBy("code")
            .agg(F.min("member_key").alias(f"{role}_key"))
        )
        cells = skew_safe_join(cells.withColumn("code", code), keys, ["code"])

    is_requestable = F.least(*(F.isnotnull(f"{role}_key") for role in codes))
    filters = F.sort_array(
        F.concat(
            *(
                F.collect_set(F.when(is_requestable, F.col(f"{role}_key")))
                for role in codes
            )
        )
    )
    document = F.struct(
        F.col("dataset_id").cast("string").alias("id"),
        filters.alias(LIST_FIELDS["filters"]),
    )
    return cells.groupBy("dataset_id", F.year("month_start").alias("year_no")).agg(
        F.sum(F.when(is_requestable, F.col("count")).otherwise(0)).alias(
            "missing_months"
        ),
        F.sum(F.when(is_requestable, 0).otherwise(F.col("count"))).alias(
            "unrequestable_months"
        ),
        F.when(F.bool_or(is_requestable), F.to_json(document)).alias("json_text"),
    )


def _form_fields(name: str, values: Column) -> Column:
    """URL-encode an array as repeated `name=value` form fields, skipping nulls."""
    return F.transform(
        F.array_compact(values),
        lambda value: F.concat(F.lit(f"{name}="), F.url_encode(value)),
    )
