"""The staging step of the indicator load: select each source's latest input and write it to a staging area."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import SITE_URL
from statloom.operators.joins import skew_safe_join
from statloom.operators.latest import keep_latest, with_latest_document
from statloom.operators.parsing import repartition_if_small
from statloom.session import cached, run_concurrently
from statloom.sinks.csv import CSV_OPTIONS, overwrite_csv
from statloom.sinks.parquet import overwrite, write_report
from statloom.sinks.workspace import new_shared_folder
from statloom.sources import html
from statloom.sources.tables import read_table

TABLE_LAYOUTS = ("rate", "quote")
LAYOUTS = (*TABLE_LAYOUTS, "matrix")

_MANIFEST_SCHEMA = (
    "source_id bigint, indicator string, layout string, status string, fetch_id bigint, file_url string,"
    " workbook_id bigint, table_rows int"
)
# Tables rarely have more than three columns. Extra cells go into one tab-delimited field, which is safe
# because cell text never contains tabs.
_CELL_FIELDS = ("cell_1", "cell_2", "cell_3")
_TABLE_SCHEMA = "source_id bigint, row_no int, cell_1 string, cell_2 string, cell_3 string, more_cells string, layout string"
_WORKBOOK_SCHEMA = (
    "source_id bigint, sheet_name string, xlsx_bytes binary, has_bytes boolean"
)


def source_staging_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site_url: str = SITE_URL,
) -> DataFrame:
    """Stage every source's latest table or workbook and return the manifest.

    `status` is 'staged', or the first failed check: 'bad_layout', 'no_page', 'no_table', 'no_link' or
    'no_file'. There is no fallback to older pages or workbooks, and workbooks aren't parsed.
    """
    manifest = StagingArea(
        spark, output_dir or new_shared_folder(spark, "staging")
    ).stage(input_dir, site_url)
    return manifest.select(
        "source_id", "status", "fetch_id", "file_url", "workbook_id", "table_rows"
    )


@dataclass(frozen=True)
class StagingArea:
    """A folder containing the sources' HTML tables as CSV, their raw workbook bytes and a manifest.

    Everything is keyed by `source_id`, so sources with the same staging name can't overwrite each
    other, and the file count scales with data volume rather than the number of sources.
    """

    spark: SparkSession
    folder: str

    def stage(
        self,
        input_dir: str,
        site_url: str = SITE_URL,
        only_layouts: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite staged data with each source's latest input, optionally filtered by layout; return the manifest."""
        layouts = set(only_layouts or LAYOUTS)
        catalog = read_table(self.spark, input_dir, "source_catalog")
        if only_layouts:
            catalog = catalog.where(F.col("layout").isin(*only_layouts))
        pages = read_table(self.spark, input_dir, "fetched_pages")
        latest_pages = with_latest_document(catalog, pages, ["fetched_at", "fetch_id"])

        with cached(_parse_pages(latest_pages, site_url)) as sources:
            downloads = _get_latest_downloads(
                sources, read_table(self.spark, input_dir, "workbook_files")
            )

            def stage_tables() -> None:
                if layouts.intersection(TABLE_LAYOUTS):
                    self._write_tables(sources)

            def stage_workbooks() -> DataFrame:
                return (
                    overwrite(downloads, f"{self.folder}/workbooks")
                    if "matrix" in layouts
                    else downloads.limit(0)
                )

            _, staged_workbooks = run_concurrently(
                self.spark, stage_tables, stage_workbooks
            )
            return write_report(
                _build_manifest(sources, staged_workbooks),
                f"{self.folder}/manifest",
                sources=F.count("*"),
                staged=F.count_if(F.col("status") == "staged"),
            )

    def manifest(self) -> DataFrame:
        """Read the manifest: one row per source, identifying its staged input or the reason it wasn't staged."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def tables(self, layout: str) -> DataFrame:
        """Read one layout's staged table rows, including headers, as `source_id`, `row_no` and `cells`."""
        records = self.spark.read.csv(
            f"{self.folder}/tables", _TABLE_SCHEMA, **CSV_OPTIONS
        )
        cells = F.concat(
            F.array(*_CELL_FIELDS), F.coalesce(F.split("more_cells", "\t"), F.array())
        )
        return records.where(F.col("layout") == layout).select(
            "source_id", "row_no", cells.alias("cells")
        )

    def workbooks(self) -> DataFrame:
        """Read the staged workbooks as `source_id`, the `sheet_name` to load and the raw `xlsx_bytes`."""
        staged_workbooks = self.spark.read.schema(_WORKBOOK_SCHEMA).parquet(
            f"{self.folder}/workbooks"
        )
        return (
            repartition_if_small(staged_workbooks).where("has_bytes").drop("has_bytes")
        )

    def _write_tables(self, sources: DataFrame) -> None:
        rows = sources.select(
            "source_id", "layout", F.posexplode("first_table").alias("index", "cells")
        )
        num_cell_fields = len(_CELL_FIELDS)
        extra_cells = F.array_join(
            F.slice("cells", num_cell_fields + 1, F.size("cells")), "\t", ""
        )
        records = rows.select(
            "source_id",
            (F.col("index") + 1).alias("row_no"),
            *(
                F.get("cells", index).alias(name)
                for index, name in enumerate(_CELL_FIELDS)
            ),
            F.when(F.size("cells") > num_cell_fields, extra_cells).alias("more_cells"),
            "layout",
        )
        overwrite_csv(records, f"{self.folder}/tables", ["layout"])


def _parse_pages(sources: DataFrame, site_url: str) -> DataFrame:
    """Parse each source's `html` into `first_table` or `file_url`, depending on its layout."""
    layout, page = F.col("layout"), F.col("html")
    parsed_pages = sources.select(
        "source_id",
        F.col("indicator_name").alias("indicator"),
        "layout",
        "sheet_name",
        "fetch_id",
        page.isNotNull().alias("has_page"),
        html.extract_first_table(F.when(layout.isin(*TABLE_LAYOUTS), page)).alias(
            "first_table"
        ),
        html.links(F.when(layout == "matrix", page)).alias("links"),
    )
    matching_links = F.filter(
        "links",
        lambda link: link["chosen"] & (link["zoom_title"] == F.col("indicator")),
    )
    return parsed_pages.withColumn(
        "file_url", F.concat(F.lit(site_url), F.get(matching_links, 0)["href"])
    ).drop("links")


def _get_latest_downloads(sources: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return the latest download of each source's link. Deduplicate on metadata only, then join the bytes by id."""
    order_by = ["fetched_at", "workbook_id"]
    latest_downloads = keep_latest(
        workbooks.select("file_url", *order_by), ["file_url"], order_by
    )
    matched_sources = skew_safe_join(
        sources.select("source_id", "sheet_name", "file_url"),
        latest_downloads,
        ["file_url"],
        "inner",
    )
    return workbooks.join(matched_sources, "workbook_id").select(
        "source_id",
        "sheet_name",
        "workbook_id",
        "xlsx_bytes",
        F.isnotnull("xlsx_bytes").alias("has_bytes"),
    )


def _build_manifest(sources: DataFrame, downloads: DataFrame) -> DataFrame:
    return (
        sources.withColumn("table_rows", F.array_size("first_table"))
        .join(downloads, "source_id", "left")
        .select(
            "source_id",
            "indicator",
            "layout",
            _staging_status().alias("status"),
            "fetch_id",
            "file_url",
            "workbook_id",
            "table_rows",
        )
    )


def _staging_status() -> Column:
    is_matrix = F.col("layout") == "matrix"
    return (
        F.when(~F.col("layout").isin(*LAYOUTS), "bad_layout")
        .when(~F.col("has_page"), "no_page")
        .when(~is_matrix & F.col("table_rows").isNull(), "no_table")
        .when(is_matrix & F.col("file_url").isNull(), "no_link")
        .when(is_matrix & ~F.col("has_bytes").eqNullSafe(True), "no_file")
        .otherwise("staged")
    )
