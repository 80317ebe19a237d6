"""The indicator load: build a panel of validity intervals from the catalogue, landed pages and workbooks.

A run writes `staging` and `report` to its output folder, plus `panel` for a full load or `intervals` for a
single layout. A source whose latest input is missing or unusable produces no rows and doesn't fail the run.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import RUN_DATE, SITE_URL
from statloom.plans.indicators.staging import LAYOUTS, StagingArea
from statloom.plans.indicators.transforms import TRANSFORMS
from statloom.session import run_concurrently
from statloom.sinks.panel import union_panel_parts, publish_panel
from statloom.sinks.parquet import overwrite, write_report
from statloom.sinks.workspace import new_shared_folder


@dataclass(frozen=True)
class IndicatorLoad:
    """The result of staging and transforming the catalogue's sources."""

    panel: DataFrame
    sources: DataFrame

    def report(self, panel: DataFrame, folder: str) -> DataFrame:
        """Write a report with each source's load status and its output and skipped row counts.

        Table rows are skipped if they have no date, and sheet rows if they have no region or the sheet has no dates.
        """
        row_counts = panel.groupBy("source_id").agg(F.count("*").alias("panel_rows"))
        status = F.when(F.col("status") != "staged", F.col("status")).otherwise(
            F.coalesce(
                "problem",
                F.when(F.col("panel_rows") > 0, "loaded").otherwise("no_rows"),
            )
        )
        header_rows = (F.col("layout") == "rate").cast("int")
        skipped_rows = F.greatest(
            F.col("table_rows") - header_rows - F.col("panel_rows"),
            "dropped_rows",
            F.lit(0),
        )
        report = (
            self.sources.join(row_counts, "source_id", "left")
            .fillna({"panel_rows": 0})
            .select(
                "source_id",
                "layout",
                status.alias("status"),
                "panel_rows",
                skipped_rows.alias("skipped_rows"),
            )
        )
        return write_report(
            report,
            folder,
            unusable_sources=F.count_if(F.col("status") != "loaded"),
            panel_rows=F.sum("panel_rows"),
            skipped_rows=F.sum("skipped_rows"),
        )


def indicator_panel_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    site_url: str = SITE_URL,
) -> DataFrame:
    """Load every catalogued source according to its layout, and publish one sorted Parquet panel."""
    output_dir = output_dir or new_shared_folder(spark, "indicator-panel")
    load = load_sources(spark, input_dir, output_dir, run_date, site_url)
    published_panel = publish_panel(load.panel, f"{output_dir}/panel")
    load.report(published_panel, f"{output_dir}/report")
    return published_panel


def indicator_load_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site_url: str = SITE_URL,
) -> DataFrame:
    """Run the indicator load without publishing, and report each source's status and loaded and skipped row counts."""
    output_dir = output_dir or new_shared_folder(spark, "indicator-report")
    load = load_sources(spark, input_dir, output_dir, RUN_DATE, site_url)
    return load.report(load.panel, f"{output_dir}/report")


def rate_page_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load only the rate sources, reading the date and rate columns from the first table on each one's latest page."""
    return _load_layout(spark, input_dir, output_dir, run_date, SITE_URL, "rate")


def quote_page_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load only the quote sources. Values are kept as quoted, not converted to per-unit prices."""
    return _load_layout(spark, input_dir, output_dir, run_date, SITE_URL, "quote")


def matrix_workbook_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    site_url: str = SITE_URL,
) -> DataFrame:
    """Load only the matrix sources: follow each page's link and unpivot the named sheet by region."""
    return _load_layout(spark, input_dir, output_dir, run_date, site_url, "matrix")


def load_sources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date,
    site_url: str,
    only_layouts: Collection[str] | None = None,
) -> IndicatorLoad:
    """Stage the catalogue's sources, optionally filtered by layout, and plan their transforms."""
    staging = StagingArea(spark, f"{output_dir}/staging")
    manifest = staging.stage(input_dir, site_url, only_layouts)
    results = run_concurrently(
        spark,
        *(
            partial(TRANSFORMS[layout], staging, run_date)
            for layout in only_layouts or LAYOUTS
        ),
    )
    findings = reduce(DataFrame.unionByName, (result.findings for result in results))
    return IndicatorLoad(
        panel=union_panel_parts(*(result.intervals for result in results)),
        sources=manifest.join(findings, "source_id", "left"),
    )


def _load_layout(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run_date: date,
    site_url: str,
    layout: str,
) -> DataFrame:
    output_dir = output_dir or new_shared_folder(spark, f"{layout}-load")
    load = load_sources(spark, input_dir, output_dir, run_date, site_url, [layout])
    panel = overwrite(load.panel, f"{output_dir}/intervals")
    load.report(panel, f"{output_dir}/report")
    return panel
