"""Detect unannounced rebasing in level series and splice the segments together.

Rebasing multiplies all later values by a constant, which is a permanent level shift on a log scale.
Detection must rule out three kinds of false positive: ordinary growth, which is removed by detrending each
series; one or two outliers, after which the series reverts; and long gaps, over which larger changes are expected.
"""

from functools import reduce
from itertools import product
from math import log
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.operators.observations import (
    LEVEL_TYPES,
    OBSERVATION_KEY,
    SERIES_KEY,
    series_month_window,
    current_observations,
    with_month_no,
)
from statloom.sources.tables import read_table

# A level shift must exceed both this size and this multiple of the series' median absolute detrended change.
MIN_STEP = log(1.1)
MIN_DEVIATIONS = 8.0
# Minimum number of changes between positive values needed to estimate that median.
MIN_MOVES = 6
# Runs of up to this many anomalous values are treated as outliers rather than as a new base.
MAX_CONSECUTIVE_OUTLIERS = 2


def series_rebase_splice(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every observation of the level series with its value `spliced` onto the series' latest base.

    `rebased` flags the first month of a new base, `base_no` numbers the bases from 1, and `link_factor` is
    the multiplier applied. A level shift needs two values on each side, so one in the last month is only detected
    once the next month confirms it. Zero and negative values are rescaled but excluded from detection.
    """
    observations = current_observations(read_table(spark, input_dir, "sdmx_series"))
    return splice_series(observations.where(F.col("type_code").isin(*LEVEL_TYPES)))


def splice_series(observations: DataFrame) -> DataFrame:
    """Detect rebasing and rescale values to the latest base. All windows share one shuffle and one sort by series."""
    level = F.col("level")
    change = F.col("move")
    shift = F.col("step")
    series_window = Window.partitionBy(*SERIES_KEY)

    log_levels = with_month_no(observations).withColumn(
        "level", F.log(F.when(F.col("value") > 0, F.col("value")))
    )
    growth = F.median(change / F.col("months")).over(series_window)
    detrended = _with_level_changes(log_levels).withColumn(
        "level", level - growth * F.col("month_no")
    )
    level_changes = _with_level_changes(
        detrended.withColumn("level", F.when(_is_plausible_level(), level))
    )

    scaled_change = F.abs(change) / F.sqrt("months")
    is_level_shift = (
        (F.abs(change) > MIN_STEP)
        & (scaled_change > MIN_DEVIATIONS * F.median(scaled_change).over(series_window))
        & (F.count(change).over(series_window) >= MIN_MOVES)
    )
    later_shift_sum = F.sum(shift).over(series_window) - F.sum(shift).over(
        series_month_window()
    )
    linked = level_changes.withColumn(
        "step", F.when(is_level_shift, change).otherwise(0.0)
    ).select(
        *OBSERVATION_KEY,
        "value",
        (shift != 0).alias("rebased"),
        (F.count_if(shift != 0).over(series_month_window()) + 1)
        .cast("int")
        .alias("base_no"),
        F.exp(later_shift_sum).alias("link_factor"),
    )
    return linked.withColumn("spliced", F.col("value") * F.col("link_factor"))


def _with_level_changes(df: DataFrame) -> DataFrame:
    """Add `move`, the change from the previous non-null `level`, and `months`, the gap between the two."""
    preceding_window = series_month_window().rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("level")
    month_no = F.col("month_no")
    return df.withColumns(
        {
            "move": level - F.last(level, ignorenulls=True).over(preceding_window),
            "months": month_no
            - F.max(F.when(level.isNotNull(), month_no)).over(preceding_window),
        }
    )


def _is_plausible_level() -> Column:
    """Check that `level` is close to at least one neighbour and is not a transient spike or dip."""
    level = F.col("level")
    lags, leads = (
        [
            F.expr(f"{func_name}(level, {offset + 1}) ignore nulls").over(
                series_month_window()
            )
            for offset in range(MAX_CONSECUTIVE_OUTLIERS)
        ]
        for func_name in ("lag", "lead")
    )
    has_close_neighbour = reduce(
        or_, (_is_close(level, neighbour) for neighbour in lags + leads)
    )
    spike_conditions = (
        _is_close(lag, lead) & ~_is_close(level, lag) & ~_is_close(level, lead)
        for lag, lead in product(lags, leads)
    )
    return has_close_neighbour & ~reduce(or_, spike_conditions)


def _is_close(left: Column, right: Column) -> Column:
    return (F.abs(left - right) <= MIN_STEP).eqNullSafe(True)
