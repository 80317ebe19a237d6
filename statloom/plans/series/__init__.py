"""Monthly time series from the SDMX archive."""

from statloom.plans.series.gaps import gap_interpolation, series_gaps
from statloom.plans.series.indices import (
    chained_index,
    seasonal_adjustment,
    year_over_year,
)
from statloom.plans.series.monitoring import (
    approx_series_counts,
    approx_value_quantiles,
    series_outliers,
)
from statloom.plans.series.periods import period_rollup, year_month_matrix
from statloom.plans.series.regions import region_correlation, region_ranking
from statloom.plans.series.revisions import observation_revisions, vintage_snapshot
from statloom.plans.series.with_rates import observations_with_rates, quote_pass_through

__all__ = [
    "approx_series_counts",
    "approx_value_quantiles",
    "chained_index",
    "gap_interpolation",
    "observation_revisions",
    "observations_with_rates",
    "period_rollup",
    "quote_pass_through",
    "region_correlation",
    "region_ranking",
    "seasonal_adjustment",
    "series_gaps",
    "series_outliers",
    "vintage_snapshot",
    "year_month_matrix",
    "year_over_year",
]
