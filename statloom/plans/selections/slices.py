"""Evaluate saved selections against the series archive."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import parse_month
from statloom.functions.numbers import parse_number
from statloom.functions.series_keys import PERIOD, attribute_text, series_codes
from statloom.operators.observations import FETCH_ORDER, explode_obs_entries
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.plans.selections.members import ROLES, resolve_selected_codes
from statloom.session import run_concurrently
from statloom.sinks.parquet import overwrite, write_report
from statloom.sinks.workspace import new_shared_folder
from statloom.sources.selections import read_selections
from statloom.sources.tables import read_table

# Map each role to the entry column that holds its raw value.
ROLE_COLUMNS = {
    "region": "region_code",
    "type": "type_code",
    "month": "period",
    "year": "year_text",
}

REGION_BUCKETS = 128
SLICE_PARTITIONS = 16


def join_matching_entries(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Join each readable request to the matching entries in its dataset, keeping duplicates.

    A role is filtered only if the request has codes for it. The join key is the dataset plus a hash bucket of
    the region (`slot`). This spreads a large dataset across tasks and compares a request only with entries
    in its regions' buckets. Only matching entries are parsed.
    """
    keyed = records.select(
        "dataset_id",
        "record_id",
        "fetched_at",
        *series_codes(),
        attribute_text(PERIOD).alias("period"),
        "obs",
    )
    entries = explode_obs_entries(keyed).withColumn(
        "slot", _region_bucket(F.col("region_code"))
    )
    buckets = F.when(
        F.size("region_codes") > 0,
        F.array_distinct(F.transform("region_codes", _region_bucket)),
    ).otherwise(F.sequence(F.lit(0), F.lit(REGION_BUCKETS - 1)))
    predicates = (
        f"(size({role}_codes) = 0 OR array_contains({role}_codes, {column}))"
        for role, column in ROLE_COLUMNS.items()
    )
    return (
        entries.join(
            requests.where("readable").withColumn("slot", F.explode(buckets)),
            ["dataset_id", "slot"],
        )
        .where(" AND ".join(predicates))
        .transform(
            with_columns_evaluated_once,
            month_start=parse_month(F.col("year_text"), F.col("period")),
            value=parse_number(F.col("value_text")),
        )
    )


def sdmx_selection_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every readable selection's slice of the archive to `slices`, across all deliveries.

    `report` records whether each selection is readable and which of its filters were ignored.
    """
    output_dir = output_dir or new_shared_folder(spark, "selection-slices")
    selections = read_selections(read_table(spark, input_dir, "selections"))
    requests = resolve_selected_codes(
        selections, read_table(spark, input_dir, "dimension_members")
    )
    slices = (
        join_matching_entries(requests, read_table(spark, input_dir, "sdmx_series"))
        .select(
            "selection_id",
            "record_id",
            "obs_pos",
            "region_code",
            "type_code",
            "month_start",
            "value",
        )
        .distinct()
        .withColumn("folder", _slice_partition(F.col("selection_id")))
        .hint("rebalance", "folder")
        .sortWithinPartitions("folder", "selection_id")
    )
    stored, _ = run_concurrently(
        spark,
        partial(overwrite, slices, f"{output_dir}/slices", ["folder"]),
        partial(
            write_report,
            requests.select("selection_id", "readable", "ignored_filters"),
            f"{output_dir}/report",
            unreadable_selections=F.count_if(~F.col("readable")),
            ignored_filters=F.sum(F.size("ignored_filters")),
        ),
    )
    return stored.drop("folder")


def read_slice(spark: SparkSession, output_dir: str, selection_id: int) -> DataFrame:
    """Read one selection's slice, using partition pruning and the sort order to skip other selections."""
    target_id = F.lit(selection_id).cast("bigint")
    slices = spark.read.parquet(f"{output_dir}/slices")
    return slices.where(
        (F.col("folder") == _slice_partition(target_id))
        & (F.col("selection_id") == target_id)
    ).drop("folder")


def selection_crosstab(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate each selection's valid entries by its line and column dimensions.

    Each cell has the most recently fetched `value` and a count of its `entries`. Values are not summed.
    """
    selections = read_selections(read_table(spark, input_dir, "selections"))
    members = read_table(spark, input_dir, "dimension_members")
    requests = resolve_selected_codes(selections, members).join(
        _resolve_axis_roles(selections, members), "selection_id", "left"
    )
    entries = join_matching_entries(
        requests, read_table(spark, input_dir, "sdmx_series")
    ).dropna(subset=["region_code", "type_code", "month_start", "value"])
    role_columns_sql = ", ".join(ROLE_COLUMNS[role] for role in ROLES)
    axis_keys = [
        F.expr(
            f"concat_ws('|', transform({axis}_roles, role_no -> elt(role_no, {role_columns_sql}))) AS {axis}_key"
        )
        for axis in ("line", "column")
    ]
    return (
        entries.select("selection_id", "goods_code", *axis_keys, "value", *FETCH_ORDER)
        .distinct()
        .groupBy("selection_id", "goods_code", "line_key", "column_key")
        .agg(
            F.max_by("value", F.struct(*FETCH_ORDER)).alias("value"),
            F.count("*").alias("entries"),
        )
    )


def _region_bucket(region_code: Column) -> Column:
    return F.pmod(F.hash(region_code), F.lit(REGION_BUCKETS))


def _slice_partition(selection_id: Column) -> Column:
    return F.pmod(F.hash(selection_id), F.lit(SLICE_PARTITIONS))


def _resolve_axis_roles(selections: DataFrame, members: DataFrame) -> DataFrame:
    """Map each axis's dimensions, in order, to 1-based positions in `ROLES`, as `line_roles` and `column_roles`.

    A dimension takes its role from the smallest member key with the prefix `<dim_id>_`.
    """
    parts = F.split("member_key", "_")
    prefixes = F.transform(
        F.slice(parts, 2, F.size(parts)),
        lambda _, index: F.array_join(F.slice(parts, 1, index + 1), "_"),
    )
    role_no = F.array_position(
        F.lit(list(ROLES)), F.min_by("dim_role", "member_key")
    ).cast("int")
    dimensions = (
        members.select("member_key", "dim_role", F.explode(prefixes).alias("dim_id"))
        .groupBy("dim_id")
        .agg(role_no.alias("role_no"))
        .where(F.col("role_no") > 0)
    )
    axis_dimensions = selections.select(
        "selection_id",
        F.size("line_ids").alias("lines"),
        F.posexplode(F.concat("line_ids", "column_ids")).alias("index", "dim_id"),
    )
    is_line = F.col("index") < F.col("lines")
    roles = [
        F.sort_array(F.collect_list(F.when(is_on_axis, F.struct("index", "role_no"))))[
            "role_no"
        ].alias(name)
        for name, is_on_axis in (("line_roles", is_line), ("column_roles", ~is_line))
    ]
    return (
        axis_dimensions.join(dimensions, "dim_id").groupBy("selection_id").agg(*roles)
    )
