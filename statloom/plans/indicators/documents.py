"""Extract all cells and links from landed pages and workbooks, for exploring a new source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import SITE_URL
from statloom.sinks.parquet import overwrite, write_report
from statloom.sinks.workspace import new_shared_folder
from statloom.sources import html
from statloom.sources.tables import read_table_repartitioned
from statloom.sources.workbook import cell_date, cell_number, read_worksheets


def html_table_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per occupied slot of each HTML table. Spanning cells are repeated, and numbers stay as text."""
    return html.explode_table_slots(
        read_table_repartitioned(spark, input_dir, "fetched_pages"), "fetch_id"
    )


def page_links(
    spark: SparkSession, input_dir: str, site_url: str = SITE_URL
) -> DataFrame:
    """Extract all links from each page. `chosen` flags the link that a load would follow for its title."""
    pages = read_table_repartitioned(spark, input_dir, "fetched_pages")
    href = F.col("link.href")
    return pages.select(
        "fetch_id", F.posexplode(html.links(F.col("html"))).alias("index", "link")
    ).select(
        "fetch_id",
        (F.col("index") + 1).alias("link_no"),
        href,
        "link.zoom_title",
        F.when(href.startswith("/"), F.concat(F.lit(site_url), href))
        .otherwise(href)
        .alias("url"),
        "link.chosen",
    )


def workbook_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each non-empty cell with its typed value. Unreadable workbooks are listed in `report`."""
    output_dir = output_dir or new_shared_folder(spark, "workbook-cells")
    workbooks = read_table_repartitioned(spark, input_dir, "workbook_files").select(
        "workbook_id", "xlsx_bytes"
    )
    rows = overwrite(read_worksheets(workbooks), f"{output_dir}/worksheets")
    unreadable_workbooks = rows.where(F.col("problem").isNotNull()).select(
        "workbook_id", "problem"
    )
    write_report(
        unreadable_workbooks, f"{output_dir}/report", unreadable_workbooks=F.count("*")
    )

    row_key = ["workbook_id", "sheet_name", "row_no"]
    kind = F.col("cell.kinds")
    text = F.col("cell.texts")
    return (
        rows.select(
            *row_key,
            F.posexplode(F.arrays_zip("kinds", "texts")).alias("index", "cell"),
        )
        .where(kind.isNotNull())
        .select(
            *row_key,
            (F.col("index") + 1).alias("col_no"),
            kind.alias("kind"),
            F.when(~kind.isin("number", "date"), text).alias("text_value"),
            cell_number(kind, text).alias("number_value"),
            cell_date(kind, text).alias("date_value"),
        )
    )
