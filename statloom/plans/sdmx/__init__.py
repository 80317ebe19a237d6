"""Jobs that load SDMX statistics from replies, files and the series archive."""

from statloom.plans.sdmx.archive import (
    archive_decode,
    key_by_concept,
    observation_quarantine,
)
from statloom.plans.sdmx.backfill import sdmx_backfill_resume
from statloom.plans.sdmx.files import scan_dataset_files, sdmx_file_panel_job
from statloom.plans.sdmx.load import sdmx_panel_job
from statloom.plans.sdmx.positions import positional_zip
from statloom.plans.sdmx.upsert import observation_upsert

__all__ = [
    "archive_decode",
    "key_by_concept",
    "observation_quarantine",
    "observation_upsert",
    "positional_zip",
    "scan_dataset_files",
    "sdmx_backfill_resume",
    "sdmx_file_panel_job",
    "sdmx_panel_job",
]
