"""Row-level views of the rate archive: validation and publication order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import parse_date
from statloom.functions.numbers import parse_number
from statloom.operators.latest import deduplicate_by_key, keep_latest
from statloom.operators.long_groups import ordered_groups, row_number
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.operators.points import LANDING_ORDER, POINT_KEY, get_latest_points
from statloom.sinks.parquet import write_report
from statloom.sinks.workspace import materialise, new_shared_folder
from statloom.sources.tables import read_table


def rate_row_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and parse the rows, then mark each as 'bad_date', 'bad_number', 'superseded' or 'current'.

    Rows with a bad date or number are also written to `quarantine` with their raw values.
    """
    rate_rows = read_table(spark, input_dir, "rate_rows")
    parsed = with_columns_evaluated_once(
        deduplicate_by_key(rate_rows, ["row_id"]),
        point_date=parse_date(F.col("date_text")),
        units=parse_number(F.col("units_text")),
        value=parse_number(F.col("value_text")),
    )
    error_status = F.when(F.col("point_date").isNull(), "bad_date").when(
        F.col("value").isNull(), "bad_number"
    )
    rows = materialise(parsed.withColumn("status", error_status), "parsed-rate-rows")
    write_report(
        rows.where("status IS NOT NULL").select(*rate_rows.columns, "status"),
        f"{output_dir or new_shared_folder(spark, 'rate-validation')}/quarantine",
        rejected_rows=F.count("*"),
    )
    # Join the latest rows back on the unique row id rather than on source and date, which many rows may share.
    latest_rows = keep_latest(
        rows.where("status IS NULL"), ["source_id", "point_date"], LANDING_ORDER
    )
    current = latest_rows.select("row_id", F.lit("current").alias("won"))
    status = F.coalesce("status", "won", F.lit("superseded")).alias("status")
    return rows.join(current, "row_id", "left").select(
        "row_id", "source_id", "point_date", "units", "value", status
    )


def panel_row_ordinal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each point a 1-based row number in panel order: date and indicator descending, then source."""
    indicators = read_table(spark, input_dir, "source_catalog").selectExpr(
        "source_id", "indicator_name AS indicator"
    )
    labelled = get_latest_points(read_table(spark, input_dir, "rate_rows")).join(
        indicators, "source_id", "left"
    )
    points = labelled.withColumn("reversed_id", F.bitwise_not("source_id"))
    ordered = ordered_groups(
        points, [], ["date_from", "indicator", "reversed_id", "value"], descending=True
    )
    return (
        ordered.with_columns(ordinal=row_number())
        .rows()
        .select(*POINT_KEY, "indicator", "value", "ordinal")
    )
