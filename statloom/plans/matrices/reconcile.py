"""Reconcile the roll-up rows that a load drops against the region rows that it keeps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.exact_sums import (
    limb_value_at,
    sum_as_double,
    negate_limbs,
    limb_positions,
    sum_sign,
    to_limbs,
)
from statloom.functions.numbers import is_number, parse_number, normalise_number
from statloom.functions.regions import is_country, is_rollup
from statloom.operators.joins import skew_safe_join
from statloom.operators.latest import deduplicate_by_key
from statloom.operators.long_groups import ordered_groups, lag_non_null
from statloom.operators.matrix import (
    HEADER_ROW,
    SHEET_ROW_KEY,
    get_archived_headers,
    filter_data_rows,
    unpivot,
)
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.sinks.workspace import materialise
from statloom.sources.tables import read_table

TOLERANCE = "0.05"

# Sentinel `owner` for the whole sheet. All other `owner` values are district row numbers.
_WHOLE_SHEET_OWNER = 0


def matrix_rollup_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each reported country or district total with the sum of its regions.

    A country row covers all regions in its sheet, and a district row those below it up to the next roll-up row.
    Sums use arbitrary precision, so `agrees` doesn't depend on rounding or summation order.
    """
    label = F.col("row_label")
    archived_rows = read_table(spark, input_dir, "sheet_rows").where(
        F.col("row_no") >= HEADER_ROW
    )
    sheet_rows = materialise(
        deduplicate_by_key(
            archived_rows.select(*SHEET_ROW_KEY, "row_label", "cells"), SHEET_ROW_KEY
        ),
        "sheet-rows",
    )
    headers = get_archived_headers(sheet_rows)
    rows = filter_data_rows(sheet_rows)
    reported_totals = (
        unpivot(rows.where(is_rollup(label)), headers, "sheet_id")
        .where(is_number(F.col("cell")))
        .withColumn(
            "owner",
            F.when(is_country(label), _WHOLE_SHEET_OWNER).otherwise(F.col("row_no")),
        )
    )
    sum_limbs = F.coalesce("terms", F.array())
    joined_totals = skew_safe_join(
        reported_totals,
        _sum_regions_by_owner(rows, headers),
        ["sheet_id", "owner", "col_pos"],
    )
    totals_with_diff = with_columns_evaluated_once(
        joined_totals, excess=F.concat(to_limbs(F.col("cell")), negate_limbs(sum_limbs))
    )
    tolerance = to_limbs(F.lit(TOLERANCE))
    is_within_tolerance = (sum_sign(F.concat("excess", tolerance)) > 0) & (
        sum_sign(F.concat("excess", negate_limbs(tolerance))) < 0
    )
    return totals_with_diff.select(
        "sheet_id",
        "row_no",
        "col_pos",
        "row_label",
        F.col("date_from").alias("cell_date"),
        parse_number(F.col("cell")).alias("stated"),
        sum_as_double(sum_limbs).alias("summed"),
        F.coalesce("missing_cells", F.lit(0)).alias("missing_cells"),
        is_within_tolerance.alias("agrees"),
    )


def _sum_regions_by_owner(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Sum the regions per sheet, `owner` and column, returning the sum's limbs as `terms` and a `missing_cells` count."""
    label = F.col("row_label")
    by_sheet = ordered_groups(rows, ["sheet_id"], ["row_no"])
    rows_with_heading = by_sheet.with_columns(
        heading=lag_non_null(F.when(is_rollup(label), F.col("row_no")))
    ).rows()
    cells = unpivot(rows_with_heading.where(~is_rollup(label)), headers, "sheet_id")
    number = F.col("number")
    return (
        with_columns_evaluated_once(cells, number=normalise_number(F.col("cell")))
        .withColumn("place", F.explode_outer(limb_positions(number)))
        .groupBy("sheet_id", "heading", "col_pos", "place")
        .agg(
            F.sum(limb_value_at(number, F.col("place"))).alias("amount"),
            F.count_if(number.isNull()).alias("missing"),
        )
        .withColumn(
            "owner",
            F.explode(F.array_compact(F.array(F.lit(_WHOLE_SHEET_OWNER), "heading"))),
        )
        .groupBy("sheet_id", "owner", "col_pos", "place")
        .agg(F.sum("amount").alias("amount"), F.sum("missing").alias("missing"))
        .groupBy("sheet_id", "owner", "col_pos")
        .agg(
            F.collect_list(F.struct("place", "amount")).alias("terms"),
            F.sum("missing").alias("missing_cells"),
        )
    )
