"""Models fitted to monthly series."""

from statloom.plans.models.clusters import seasonal_profile_clusters
from statloom.plans.models.forecast import index_forecast
from statloom.plans.models.rebase import series_rebase_splice
from statloom.plans.models.trend import series_smooth_trend

__all__ = [
    "index_forecast",
    "seasonal_profile_clusters",
    "series_rebase_splice",
    "series_smooth_trend",
]
