"""Data quality reports for the indicator sources and their panel, for review before publishing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import RUN_DATE
from statloom.functions.dates import utc_date
from statloom.functions.text import content_digest, empty_to_null
from statloom.operators.joins import skew_safe_join
from statloom.plans.indicators.staged import STAGED_TABLES, build_staged_panel
from statloom.sources.tables import read_table


def catalog_health(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each source's freshness, fetch and failure counts, catalog membership and staging name collisions.

    A fetch has failed if its page is null or empty. `versions` counts distinct pages from successful fetches.
    """
    catalog = read_table(spark, input_dir, "source_catalog")
    name_collisions = catalog.groupBy("physical_name").agg(
        (F.count("*") > 1).alias("name_clash")
    )
    catalog_sources = skew_safe_join(
        catalog, name_collisions, ["physical_name"]
    ).select("source_id", F.lit(True).alias("catalogued"), "name_clash")

    is_failed = F.col("content").isNull()
    fetch_stats = (
        read_table(spark, input_dir, "fetched_pages")
        .groupBy(
            "source_id", content_digest(empty_to_null(F.col("html"))).alias("content")
        )
        .agg(F.count("*").alias("fetches"), F.max("fetched_at").alias("last_at"))
        .groupBy("source_id")
        .agg(
            F.sum("fetches").alias("fetches"),
            F.sum(F.when(is_failed, F.col("fetches"))).alias("failed_fetches"),
            F.max(F.when(~is_failed, F.col("last_at"))).alias("last_good_at"),
            F.count("content").alias("versions"),
        )
    )
    return (
        catalog_sources.join(fetch_stats, "source_id", "full")
        .fillna(
            {
                "catalogued": False,
                "name_clash": False,
                "fetches": 0,
                "failed_fetches": 0,
                "versions": 0,
            }
        )
        .select(
            "source_id",
            "catalogued",
            "fetches",
            "failed_fetches",
            "last_good_at",
            F.datediff(F.lit(run_date), utc_date("last_good_at")).alias("age_days"),
            "versions",
            "name_clash",
        )
    )


def panel_interval_audit(
    spark: SparkSession, input_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the staged panel's rows, null values, duplicate keys and empty or reversed intervals per source."""
    catalog, files, sheet_rows = (
        read_table(spark, input_dir, name) for name in STAGED_TABLES
    )
    key_metrics = {
        "null_values": F.count_if(F.col("value").isNull()),
        "empty_intervals": F.count_if(F.col("date_to") == F.col("date_from")),
        "reversed_intervals": F.count_if(F.col("date_to") < F.col("date_from")),
    }
    source_metrics = {
        "panel_rows": F.sum("rows"),
        "regions": F.count_distinct("region"),
        **{name: F.sum(name) for name in key_metrics},
        "repeated_keys": F.count_if(F.col("rows") > 1),
    }
    panel_stats = (
        build_staged_panel(catalog, files, sheet_rows, run_date)
        .groupBy("source_id", "region", "date_from")
        .agg(
            F.count("*").alias("rows"),
            *(metric.alias(name) for name, metric in key_metrics.items()),
        )
        .groupBy("source_id")
        .agg(
            *(metric.alias(name) for name, metric in source_metrics.items()),
            F.min("date_from").alias("first_date"),
            F.max("date_from").alias("last_date"),
        )
    )
    return (
        catalog.select("source_id")
        .join(panel_stats, "source_id", "left")
        .fillna(0, list(source_metrics))
    )
