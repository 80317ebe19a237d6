"""Monthly observations from the SDMX series archive: one value per series and month.

Months can be redelivered and revised, so entries are deduplicated to the latest fetch. A series then has
at most 2,400 rows, which makes per-series windows and arrays safe regardless of input skew.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from statloom.functions.dates import month_index, parse_month
from statloom.functions.numbers import parse_number
from statloom.functions.series_keys import (
    PERIOD,
    attribute_text,
    has_valid_key,
    series_codes,
)
from statloom.operators.latest import keep_latest
from statloom.operators.parsing import with_columns_evaluated_once

SERIES_KEY = ["dataset_id", "region_code", "type_code", "goods_code"]
OBSERVATION_KEY = [*SERIES_KEY, "month_start"]
FETCH_ORDER = ["fetched_at", "record_id", "obs_pos"]

# Type codes: month-over-month index and year-over-year index (percent of the earlier value), and levels.
MONTHLY_INDEX_TYPE = "01"
YEARLY_INDEX_TYPE = "02"
LEVEL_TYPES = ("10", "1")


def explode_obs_entries(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode `obs` into one row per entry, with `obs_pos` (1-based), `year_text` and `value_text`.

    With `keep_empty`, a record without entries produces one row with `obs_pos` set to 0.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    other_cols = [name for name in records.columns if name != "obs"]
    entries = records.selectExpr(*other_cols, f"{explode_fn}(obs) AS (index, entry)")
    return entries.selectExpr(
        *other_cols, "coalesce(index + 1, 0) AS obs_pos", "entry.*"
    )


def parse_obs_entries(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse entries and keep those with a valid series, `month_start` and `value`, plus `obs_pos` and `extra_cols`."""
    period = attribute_text(PERIOD).alias("period")
    keyed = records.where(has_valid_key()).select(
        "dataset_id", *series_codes(), period, "obs", *extra_cols
    )
    parsed = with_columns_evaluated_once(
        explode_obs_entries(keyed),
        month_start=parse_month(F.col("year_text"), F.col("period")),
        value=parse_number(F.col("value_text")),
    )
    valid = parsed.where("month_start IS NOT NULL AND value IS NOT NULL")
    return valid.select(*OBSERVATION_KEY, "value", "obs_pos", *extra_cols)


def get_valid_entries(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return valid archived entries with their `FETCH_ORDER` columns, including duplicates and revisions."""
    return parse_obs_entries(records, "fetched_at", "record_id", *extra_cols)


def current_observations(records: DataFrame) -> DataFrame:
    """Return the most recently fetched valid `value` per series and `month_start`."""
    return keep_latest(get_valid_entries(records), OBSERVATION_KEY, FETCH_ORDER).select(
        *OBSERVATION_KEY, "value"
    )


def get_monthly_indices(records: DataFrame) -> DataFrame:
    """Return the latest month-over-month index observations. Other types are filtered out at the scan."""
    return current_observations(records).where(F.col("type_code") == MONTHLY_INDEX_TYPE)


def with_month_no(observations: DataFrame) -> DataFrame:
    """Add `month_no`, a sequential month index for use with `series_month_window`."""
    return observations.withColumn("month_no", month_index("month_start"))


def series_month_window() -> WindowSpec:
    """Return a per-series window ordered by `month_no`. Range frames over it count calendar months, not rows."""
    return Window.partitionBy(*SERIES_KEY).orderBy("month_no")


def repartition_by_series(observations: DataFrame) -> DataFrame:
    """Repartition by series key for per-series aggregations.

    `current_observations` spreads a series' months across partitions, so partial aggregation before
    this shuffle would only widen the rows.
    """
    return observations.repartition(*SERIES_KEY)


def collect_series_histories(observations: DataFrame, min_months: int) -> DataFrame:
    """Collect a sorted `history` array of (`month_no`, `value`) for each series with at least `min_months` months."""
    history = F.sort_array(F.collect_list(F.struct("month_no", "value")))
    series = (
        repartition_by_series(with_month_no(observations))
        .groupBy(*SERIES_KEY)
        .agg(history.alias("history"))
    )
    return series.where(F.size("history") >= min_months)
