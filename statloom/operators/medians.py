"""Exact medians. For an even count, the median is the mean of the two middle values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.long_groups import group_sum, ordered_groups, running_sum


def compute_exact_medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact median of the non-null column `value` for groups of any size.

    Spark's built-in `median` holds a group's distinct values in a single task's memory. This instead counts
    the occurrences of each value and uses the cumulative count to locate the middle values.
    """
    counts = df.groupBy(*keys, value).count()
    count = F.col("count")
    running_count = F.col("so_far")
    ranked = ordered_groups(counts, keys, [value]).with_columns(
        so_far=running_sum(count), total=group_sum(count)
    )
    middle_values = ranked.rows().where(
        F.col("total").between(2 * (running_count - count), 2 * running_count)
    )
    return middle_values.groupBy(*keys).agg(F.avg(value).alias(value))
