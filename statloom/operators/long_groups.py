"""Window functions over skewed groups that may be too large for a single task.

A standard window sorts each group in one task. Here, a large group is first split into chunks of
consecutive rows. The window runs within each chunk, and its output is combined with a carry-over value
derived from per-chunk aggregates. Results are exact regardless of the chunk boundaries.

Boundaries are sampled by row hash, so they are deterministic across task retries and need not be persisted.
Small groups are never split; if there are no large groups, adaptive execution prunes the chunk aggregates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from statloom.operators.parsing import with_columns_evaluated_once
from statloom.session import get_shuffle_partitions

# Session config key for the minimum average number of rows per chunk.
CHUNK_ROWS_SETTING = "spark.statloom.chunkRows"
DEFAULT_CHUNK_ROWS = 20_000
# Approximate cap on chunks per shuffle partition; chunks grow beyond the configured size to stay within it.
# This bounds both broadcasts below regardless of data volume.
CHUNKS_PER_PARTITION = 4
# Gaps between randomly sampled rows vary widely. Each chunk spans this many gaps to balance chunk sizes.
CANDIDATES_PER_BOUNDARY = 8

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed into three steps for chunked evaluation."""

    # Builds the per-chunk aggregate, given aggregate functions for the first and last non-null value.
    summary: Callable[[_Aggregate, _Aggregate], Column]
    # Builds a chunk's carry-over value, given the chunk aggregates and a window over the group's chunks.
    carry: Callable[[Column, WindowSpec], Column]
    # Builds a row's result, given the carry-over value (null in an unsplit group) and a window over the chunk.
    result: Callable[[Column, WindowSpec], Column]


def lag_non_null(value: Column) -> ChunkedWindowFunction:
    """Return the last non-null `value` before the current row in the group."""
    return ChunkedWindowFunction(
        summary=lambda first, last: last(value),
        carry=lambda last, window: F.last(last, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        result=lambda carry, window: F.coalesce(
            F.last(value, True).over(window.rowsBetween(*_PRECEDING_FRAME)), carry
        ),
    )


def lead_value(value: Column) -> ChunkedWindowFunction:
    """Return `value` from the next row in the group. `value` must not be null."""
    return ChunkedWindowFunction(
        summary=lambda first, last: first(value),
        carry=lambda first, window: F.lead(first).over(window),
        result=lambda carry, window: F.coalesce(F.lead(value).over(window), carry),
    )


def running_sum(value: Column) -> ChunkedWindowFunction:
    """Return the cumulative sum of `value`, including the current row. `value` must not be null."""
    return ChunkedWindowFunction(
        summary=lambda first, last: F.sum(value),
        carry=lambda total, window: F.sum(total).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        result=lambda carry, window: F.sum(value).over(
            window.rowsBetween(*_RUNNING_FRAME)
        )
        + F.coalesce(carry, F.lit(0)),
    )


def row_number() -> ChunkedWindowFunction:
    """Return the 1-based row number within the group as a bigint."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> ChunkedWindowFunction:
    """Return the sum of `value` over the whole group."""
    return ChunkedWindowFunction(
        summary=lambda first, last: F.sum(value),
        carry=lambda total, window: F.sum(total).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        result=lambda carry, window: F.coalesce(
            carry, F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME))
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows with large groups split into chunks. Created by `ordered_groups`."""

    chunked: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    descending: bool

    def with_columns(self, **functions: ChunkedWindowFunction) -> OrderedGroups:
        """Add one column per window function. Subsequent calls reuse the same shuffle and sort."""
        direction = F.desc if self.descending else F.asc
        chunk_window = Window.partitionBy("_long_group", *self.keys).orderBy(
            direction("_chunk")
        )
        row_window = Window.partitionBy(*self.keys, "_long_group", "_chunk").orderBy(
            *map(direction, self.order)
        )
        chunk_keys = [*self.keys, "_chunk"]
        first_last_aggs = (
            (self._greatest, self._least)
            if self.descending
            else (self._least, self._greatest)
        )
        carry_values = (
            self.chunked.where(F.col("_long_group").isNotNull())
            .groupBy("_long_group", *chunk_keys)
            .agg(
                *(
                    function.summary(*first_last_aggs).alias(name)
                    for name, function in functions.items()
                )
            )
            .select(
                F.struct(*chunk_keys).alias("_carry_to"),
                *(
                    function.carry(F.col(name), chunk_window).alias(f"_carry_{name}")
                    for name, function in functions.items()
                ),
            )
        )
        joined = self.chunked.join(
            F.broadcast(carry_values),
            F.struct(*chunk_keys) == F.col("_carry_to"),
            "left",
        )
        result_cols = (
            function.result(F.col(f"_carry_{name}"), row_window).alias(name)
            for name, function in functions.items()
        )
        return replace(self, chunked=joined.select(*self.chunked.columns, *result_cols))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows seen by subsequent window functions."""
        return replace(self, chunked=self.chunked.where(condition))

    def rows(self) -> DataFrame:
        """Return the result DataFrame without the internal chunking columns."""
        return self.chunked.drop("_long_group", "_chunk")

    def _least(self, value: Column) -> Column:
        return F.min_by(value, F.when(value.isNotNull(), F.struct(*self.order)))

    def _greatest(self, value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: bool = False,
) -> OrderedGroups:
    """Prepare `df` for chunked window functions partitioned by `keys`. With no keys, all rows form one group.

    The `order_by` columns must uniquely identify rows within a group. Null sorts as the smallest value. `df` is
    read multiple times; if it has only key and ordering columns, Spark reuses its shuffles instead of rescanning.
    """
    return OrderedGroups(
        _split_into_chunks(df, keys, order_by).drop("_cuts"), keys, order_by, descending
    )


def with_next_value(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with the value of the first `order_by` column from the next row in the group.

    The row after a chunk is the next boundary, so this needs no chunk aggregates and one less pass than `lead_value`.
    """
    next_in_chunk = F.lead(order_by[0]).over(
        Window.partitionBy(*keys, "_long_group", "_chunk").orderBy(*order_by)
    )
    chunked = _split_into_chunks(df, keys, order_by).withColumn(
        "_after_chunk", F.get("_cuts", "_chunk")[order_by[0]]
    )
    return chunked.select(
        *df.columns, F.coalesce(next_in_chunk, "_after_chunk").alias(output_col)
    )


def _split_into_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    search_depth = (
        CHUNKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    row_hash = F.xxhash64(*keys, *order_by)
    # With no keys, use a computed zero as the join key: a literal would turn the hash join into a nested loop join.
    group_hash = F.xxhash64(*keys) if keys else row_hash.bitwiseAND(0)
    hashed = df.select(
        row_hash.alias("draw"),
        group_hash.alias("_long_group"),
        F.struct(*order_by).alias("cut"),
    )
    boundaries = F.broadcast(_sample_chunk_boundaries(hashed, most=2**search_depth - 1))
    return _with_chunk_index(
        df.join(boundaries, group_hash == F.col("_long_group"), "left"),
        order_by,
        search_depth,
    )


def _with_chunk_index(
    df: DataFrame, order_by: Sequence[str], search_depth: int
) -> DataFrame:
    """Add `_chunk`, the number of boundaries in `_cuts` at or before the row.

    The binary search is unrolled so that it is compiled together with the join, which avoids copying the
    boundary array into every row.
    """
    df = df.selectExpr(
        "*", f"struct({', '.join(order_by)}) AS _position", "0 AS _passed"
    )
    for step in (2**level for level in reversed(range(search_depth))):
        next_index_sql = (
            f"_passed | if(get(_cuts, _passed | {step - 1}) <= _position, {step}, 0)"
        )
        df = df.withColumn("_passed", F.expr(next_index_sql))
    # With a plain projection, Spark would expand the join key through every level, doubling the expression each time.
    return with_columns_evaluated_once(df, _chunk=F.col("_passed")).drop(
        "_position", "_passed"
    )


def _sample_chunk_boundaries(hashed: DataFrame, most: int) -> DataFrame:
    """Sample sorted chunk boundaries (`_cuts`) for each large group, up to `most` in total.

    Rows whose hash (`draw`) meets a threshold are assigned to a fixed number of buckets. The highest hash in
    each bucket becomes a candidate, which gives a bounded uniform sample. A group's boundaries are taken
    from its sorted candidates at regular intervals.
    """
    chunk_rows = int(
        hashed.sparkSession.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS))
    )
    step = min(CANDIDATES_PER_BOUNDARY, chunk_rows)
    candidates = F.sort_array(F.collect_list("winner.cut"))
    return (
        hashed.where(f"draw >= {2**63 - 2**64 * step // chunk_rows}")
        .groupBy(F.pmod("draw", most * step))
        .agg(F.expr("max(struct(draw, _long_group, cut)) AS winner"))
        .groupBy("winner._long_group")
        .agg(
            F.filter(candidates, lambda _, index: (index + 1) % step == 0).alias(
                "_cuts"
            )
        )
        .where("size(_cuts) > 1")
    )
