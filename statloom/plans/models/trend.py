"""Hodrick-Prescott trend estimation for monthly series with gaps."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import month_from_index
from statloom.operators.observations import (
    SERIES_KEY,
    current_observations,
    collect_series_histories,
)
from statloom.sources.tables import read_table

# Conventional smoothing parameter (lambda) for monthly data.
SMOOTHNESS = 14_400.0
MIN_TREND_MONTHS = 24

_SERIES_PER_CHUNK = 1_000


def series_smooth_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the `trend` for every month from a series' first observation to its last; `value` is null in gaps.

    The trend minimises the squared errors at the observed months plus `SMOOTHNESS` times its own squared
    second differences. Each series is collected into one row, and rows are solved in vectorised batches.
    """
    series = collect_series_histories(
        current_observations(read_table(spark, input_dir, "sdmx_series")),
        MIN_TREND_MONTHS,
    )
    smooth_udf = F.arrow_udf(
        _smooth_batch, "array<struct<month_no int, value double, trend double>>"
    )
    return series.select(*SERIES_KEY, F.inline(smooth_udf("history"))).select(
        *SERIES_KEY,
        month_from_index(F.col("month_no")).alias("month_start"),
        "value",
        "trend",
    )


def _smooth_batch(histories: pa.Array) -> pa.Array:
    offsets = range(0, len(histories), _SERIES_PER_CHUNK)
    return pa.concat_arrays(
        [_smooth(histories.slice(offset, _SERIES_PER_CHUNK)) for offset in offsets]
    )


def _smooth(histories: pa.ListArray) -> pa.ListArray:
    """Pack the series into the columns of a matrix, each starting at row 0, and return their trends as lists."""
    points = histories.flatten()
    months = points.field("month_no").to_numpy()
    point_counts = histories.value_lengths().to_numpy()
    end_offsets = np.cumsum(point_counts)
    first_months = months[end_offsets - point_counts]
    lengths = months[end_offsets - 1] - first_months + 1
    parent_indices = np.repeat(np.arange(len(histories)), point_counts)
    values = np.full((lengths.max(), len(histories)), np.nan)
    values[months - first_months[parent_indices], parent_indices] = points.field(
        "value"
    )

    trends = hodrick_prescott(values, lengths)
    series_indices, row_indices = np.nonzero(np.arange(len(values)) < lengths[:, None])
    columns = {
        "month_no": (first_months[series_indices] + row_indices).astype(np.int32),
        "value": pa.array(values[row_indices, series_indices], from_pandas=True),
        "trend": trends[row_indices, series_indices],
    }
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(columns).to_struct_array())


def hodrick_prescott(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the trend of each column over its first `lengths` rows. NaN marks a missing month.

    The normal equations are symmetric and pentadiagonal, so Gaussian elimination is linear in the series length.
    """
    num_rows, num_series = values.shape
    row_indices = np.arange(num_rows)[:, None]
    observed = ~np.isnan(values)
    penalty = SMOOTHNESS * (row_indices < lengths - 2)
    diag, off_diag1, off_diag2, trend = np.zeros((4, num_rows + 2, num_series))
    diag[:num_rows] = observed | (row_indices >= lengths)
    trend[:num_rows] = np.where(observed, values, 0)
    # Each second difference (1, -2, 1) adds its outer product to three consecutive rows.
    for shift, weight in enumerate((1, 4, 1)):
        diag[shift : shift + num_rows] += weight * penalty
    for shift in (0, 1):
        off_diag1[shift : shift + num_rows] -= 2 * penalty
    off_diag2[:num_rows] = penalty

    for i in range(num_rows):
        factor1 = off_diag1[i] / diag[i]
        factor2 = off_diag2[i] / diag[i]
        diag[i + 1] -= factor1 * off_diag1[i]
        off_diag1[i + 1] -= factor1 * off_diag2[i]
        diag[i + 2] -= factor2 * off_diag2[i]
        trend[i + 1] -= factor1 * trend[i]
        trend[i + 2] -= factor2 * trend[i]
    for i in reversed(range(num_rows)):
        trend[i] = (
            trend[i] - off_diag1[i] * trend[i + 1] - off_diag2[i] * trend[i + 2]
        ) / diag[i]
    return trend[:num_rows]
