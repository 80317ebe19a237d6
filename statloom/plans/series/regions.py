"""Cross-region rankings and correlations per indicator."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.regions import is_region
from statloom.operators.joins import skew_safe_join
from statloom.operators.observations import (
    OBSERVATION_KEY,
    current_observations,
    collect_series_histories,
)
from statloom.sinks.workspace import materialise
from statloom.sources.tables import read_table

INDICATOR_KEY = ["dataset_id", "type_code", "goods_code"]
TOP_RANKS = 3
MIN_COMMON_MONTHS = 24
REGIONS_PER_BLOCK = 256

_ENTRIES_PER_CHUNK = 1_024
_CORRELATION_SCHEMA = (
    "dataset_id bigint, type_code string, goods_code string, region_a string, region_b string, months int,"
    " correlation double"
)


def region_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top three regions by value per indicator and month, including ties.

    Only regions in `dimension_members` that aren't roll-ups are ranked, which bounds each window partition.
    """
    regions = (
        read_table(spark, input_dir, "dimension_members")
        .where((F.col("dim_role") == "region") & is_region(F.col("member_name")))
        .groupBy(F.col("code").alias("region_code"))
        .agg(F.min("member_name").alias("region"))
    )
    rank_window = Window.partitionBy(*INDICATOR_KEY, "month_start").orderBy(
        F.desc("value")
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    observations = current_observations(read_table(spark, input_dir, "sdmx_series"))
    return (
        skew_safe_join(observations, regions, ["region_code"], "inner")
        .select(
            *OBSERVATION_KEY,
            "region",
            "value",
            F.rank().over(rank_window).alias("value_rank"),
            F.count("*").over(unbounded_window).alias("regions"),
        )
        .where(F.col("value_rank") <= TOP_RANKS)
    )


def region_correlation(
    spark: SparkSession, input_dir: str, block_size: int = REGIONS_PER_BLOCK
) -> DataFrame:
    """Compute per-indicator correlations for region pairs with at least 24 observed months in common.

    `correlation` is null if either series is constant over the common months. To avoid a self-join on month,
    the matrix is computed in tiles from full series histories, and only its entries are emitted as rows. An
    indicator's regions are hashed into blocks of about `block_size`, and a task holds at most two blocks.
    """
    observations = current_observations(read_table(spark, input_dir, "sdmx_series"))
    series = materialise(
        collect_series_histories(observations, MIN_COMMON_MONTHS), "series-histories"
    )
    region_counts = series.groupBy(*INDICATOR_KEY).count().where(F.col("count") > 1)
    num_blocks = F.ceil(F.col("count") / block_size).cast("int")
    replicated = skew_safe_join(series, region_counts, INDICATOR_KEY, "inner").select(
        *series.columns,
        F.pmod(F.hash("region_code"), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner"),
    )
    tiled = replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    correlations = tiled.groupBy(*INDICATOR_KEY, "low", "high").applyInArrow(
        _correlate_tile, _CORRELATION_SCHEMA
    )
    pair_columns = ("region_a", "region_b")
    return correlations.withColumns(
        {"region_a": F.least(*pair_columns), "region_b": F.greatest(*pair_columns)}
    )


def _correlate_tile(tile: pa.Table) -> pa.Table:
    """Correlate the series in the tile's low block with those in its high block."""
    histories = tile["history"].combine_chunks()
    points = histories.flatten()
    _, month_indices = np.unique(points.field("month_no"), return_inverse=True)
    values = np.full((len(tile), month_indices.max() + 1), np.nan)
    values[
        np.repeat(np.arange(len(tile)), histories.value_lengths()), month_indices
    ] = points.field("value")
    valid = ~np.isnan(values)

    block = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    overlap_counts = valid.astype(np.float32) @ valid.T.astype(np.float32)
    pair_mask = (overlap_counts >= MIN_COMMON_MONTHS) & np.outer(
        block == low, block == high
    )
    idx_a, idx_b = np.nonzero(np.triu(pair_mask, 1) if low == high else pair_mask)

    corr = np.empty(len(idx_a))
    for start in range(0, len(idx_a), _ENTRIES_PER_CHUNK):
        chunk = slice(start, start + _ENTRIES_PER_CHUNK)
        corr[chunk] = _pearson(
            values[idx_a[chunk]],
            values[idx_b[chunk]],
            valid[idx_a[chunk]] & valid[idx_b[chunk]],
        )
    return pa.table(
        {
            **{name: tile[name].take(idx_a) for name in INDICATOR_KEY},
            "region_a": tile["region_code"].take(idx_a),
            "region_b": tile["region_code"].take(idx_b),
            "months": overlap_counts[idx_a, idx_b].astype(np.int32),
            "correlation": pa.array(corr, from_pandas=True),
        }
    )


def _pearson(left: np.ndarray, right: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Compute row-wise Pearson correlations over the columns selected by `mask`; NaN if a row is constant there."""

    def demean(values: np.ndarray) -> np.ndarray:
        # Shift each row by one of its own values so constant rows become exactly zero.
        # Subtracting only the mean could leave floating-point error.
        shifted = np.where(
            mask,
            values - np.take_along_axis(values, mask.argmax(axis=1)[:, None], 1),
            0,
        )
        return np.where(
            mask, shifted - (shifted.sum(axis=1) / mask.sum(axis=1))[:, None], 0
        )

    x, y = demean(left), demean(right)
    with np.errstate(invalid="ignore"):
        return np.clip(
            (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)),
            -1,
            1,
        )
