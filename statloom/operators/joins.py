"""Many-to-one joins against a lookup table with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `df` to `lookup_df`, preserving parallelism when the join keys in `df` are skewed.

    Adaptive query execution splits a skewed partition only if the join doesn't share its shuffles. If it shares
    one with an upstream or downstream aggregation on the same keys, the hot key stays in a single task. Adding a
    hash of the keys to the join condition prevents this, and still allows a small lookup table to be broadcast.
    """
    left, right = (
        side.withColumn("_key_hash", F.xxhash64(*keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")
