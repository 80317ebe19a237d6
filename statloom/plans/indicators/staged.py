"""Full and incremental indicator loads from archived CSV files and sheets."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.defaults import RUN_DATE
from statloom.operators.joins import skew_safe_join
from statloom.operators.latest import keep_latest, with_latest_document
from statloom.operators.matrix import get_archived_headers, build_regional_intervals
from statloom.session import cached
from statloom.sinks.merged import MergedTable
from statloom.sinks.panel import PANEL_COLUMNS, union_panel_parts, publish_panel
from statloom.sinks.workspace import new_shared_folder
from statloom.sources.csv_files import FILE_READERS, explode_file_intervals
from statloom.sources.tables import read_table

STAGED_TABLES = ("source_catalog", "staged_csv", "sheet_rows")
REFRESH_FROM = datetime(2024, 10, 1, tzinfo=UTC)


def build_staged_panel(
    catalog: DataFrame, files: DataFrame, sheet_rows: DataFrame, run_date: date
) -> DataFrame:
    """Build panel rows from each source's latest file or sheet, with no fallback to older ones if it yields none."""
    sources = catalog.select(
        "source_id", F.col("indicator_name").alias("indicator"), "layout"
    )
    latest_files = with_latest_document(sources, files, ["landed_at", "file_id"])
    national_intervals = [
        explode_file_intervals(
            read_files(latest_files.where(F.col("layout") == layout)), run_date
        )
        for layout, read_files in FILE_READERS.items()
    ]
    sheet_versions = sheet_rows.select("source_id", "landed_at", "sheet_id")
    latest_sheets = keep_latest(
        sheet_versions, ["source_id"], ["landed_at", "sheet_id"]
    ).drop("landed_at")
    matrix_sheets = latest_sheets.join(
        sources.where(F.col("layout") == "matrix").drop("layout"), "source_id"
    )
    matrix_rows = skew_safe_join(
        sheet_rows.drop("landed_at"), matrix_sheets, ["source_id", "sheet_id"], "inner"
    )
    return union_panel_parts(
        *national_intervals,
        build_regional_intervals(
            matrix_rows, get_archived_headers(sheet_rows), run_date
        ),
    )


class IncrementalPanel:
    """A persisted panel in which each load overwrites only the sources that have new input.

    Each load also writes a marker row with a null `load_no` per source, so a source that yields no rows is cleared.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in PANEL_COLUMNS.items()
        )
        self._table = MergedTable(
            spark, folder, f"{schema}, load_no int, written int", _filter_latest_loads
        )

    def refresh(
        self,
        catalog: DataFrame,
        files: DataFrame,
        sheet_rows: DataFrame,
        load_no: int,
        run_date: date,
        since: datetime | None = None,
    ) -> None:
        """Rebuild the sources with input landed at or after `since`, or by default all sources with any input.

        If an updated source's latest input yields no rows, its existing rows are removed. Other sources
        aren't reprocessed, and the refresh is idempotent.
        """
        is_new = F.col("landed_at") >= since if since else F.lit(True)
        new_files = files.where(is_new)
        updated_keys = new_files.select(
            "source_id", F.explode(F.lit(list(FILE_READERS))).alias("layout")
        ).unionByName(
            sheet_rows.where(is_new).select(
                "source_id", F.lit("matrix").alias("layout")
            )
        )
        with cached(
            catalog.join(updated_keys.distinct(), ["source_id", "layout"], "left_semi")
        ) as updated_sources:
            rebuilt_rows = build_staged_panel(
                updated_sources, new_files, sheet_rows, run_date
            ).withColumn("load_no", F.lit(load_no))
            rows_with_markers = rebuilt_rows.unionByName(
                updated_sources.select("source_id"), allowMissingColumns=True
            )
            self._table.merge(
                rows_with_markers.withColumn("written", F.lit(self._table.version + 1))
            )

    def read(self) -> DataFrame:
        """Return the panel's rows, each with the `load_no` that produced it."""
        return self._table.read().where(F.col("load_no").isNotNull()).drop("written")


def _filter_latest_loads(rows: DataFrame) -> DataFrame:
    latest_markers = (
        rows.where(F.col("load_no").isNull())
        .groupBy("source_id")
        .agg(F.max("written").alias("written"))
    )
    return skew_safe_join(rows, latest_markers, ["source_id", "written"], "left_semi")


def staged_panel_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Restart the indicator load from staged files and sheets, and publish the sorted panel."""
    panel = build_staged_panel(
        *(read_table(spark, input_dir, name) for name in STAGED_TABLES), run_date
    )
    return publish_panel(
        panel, f"{output_dir or new_shared_folder(spark, 'staged-panel')}/panel"
    )


def panel_partition_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    cut_off: datetime = REFRESH_FROM,
) -> DataFrame:
    """Publish the input landed before `cut_off` as load 1, then apply the rest incrementally as load 2."""
    catalog, files, sheet_rows = (
        read_table(spark, input_dir, name) for name in STAGED_TABLES
    )
    panel = IncrementalPanel(
        spark, output_dir or new_shared_folder(spark, "refreshed-panel")
    )
    is_before_cut_off = F.col("landed_at") < cut_off
    panel.refresh(
        catalog,
        files.where(is_before_cut_off),
        sheet_rows.where(is_before_cut_off),
        1,
        run_date,
    )
    panel.refresh(catalog, files, sheet_rows, 2, run_date, since=cut_off)
    return panel.read()
