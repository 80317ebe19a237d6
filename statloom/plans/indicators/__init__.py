"""Jobs that ingest bank indicators from web tables, workbooks and staged files."""

from statloom.plans.indicators.audits import catalog_health, panel_interval_audit
from statloom.plans.indicators.csv_folders import csv_folder_panel_job
from statloom.plans.indicators.csv_series import (
    quote_csv_series,
    rate_csv_series,
    staged_file_diff,
)
from statloom.plans.indicators.documents import (
    html_table_cells,
    page_links,
    workbook_cells,
)
from statloom.plans.indicators.load import (
    indicator_load_report,
    indicator_panel_job,
    matrix_workbook_job,
    quote_page_job,
    rate_page_job,
)
from statloom.plans.indicators.staged import panel_partition_refresh, staged_panel_job
from statloom.plans.indicators.staging import source_staging_job

__all__ = [
    "catalog_health",
    "csv_folder_panel_job",
    "html_table_cells",
    "indicator_load_report",
    "indicator_panel_job",
    "matrix_workbook_job",
    "page_links",
    "panel_interval_audit",
    "panel_partition_refresh",
    "quote_csv_series",
    "quote_page_job",
    "rate_csv_series",
    "rate_page_job",
    "source_staging_job",
    "staged_file_diff",
    "staged_panel_job",
    "workbook_cells",
]
