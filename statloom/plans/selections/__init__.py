"""Saved requests for slices of SDMX datasets."""

from statloom.plans.selections.coverage import selection_coverage
from statloom.plans.selections.members import selection_members
from statloom.plans.selections.requests import (
    selection_request_forms,
    series_gap_selections,
)
from statloom.plans.selections.slices import sdmx_selection_job, selection_crosstab

__all__ = [
    "sdmx_selection_job",
    "selection_coverage",
    "selection_crosstab",
    "selection_members",
    "selection_request_forms",
    "series_gap_selections",
]
