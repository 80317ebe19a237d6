"""National series of rates and currency quotes."""

from statloom.plans.rates.calendar import (
    panel_snapshot,
    rate_daily_fill,
    rate_monthly_summary,
)
from statloom.plans.rates.interval_table import rate_interval_merge
from statloom.plans.rates.intervals import rate_change_points, single_series_intervals
from statloom.plans.rates.quotes import quote_cross_rates, quote_volatility
from statloom.plans.rates.rows import panel_row_ordinal, rate_row_validation

__all__ = [
    "panel_row_ordinal",
    "panel_snapshot",
    "quote_cross_rates",
    "quote_volatility",
    "rate_change_points",
    "rate_daily_fill",
    "rate_interval_merge",
    "rate_monthly_summary",
    "rate_row_validation",
    "single_series_intervals",
]
