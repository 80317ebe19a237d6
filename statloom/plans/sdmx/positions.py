"""Pair a document's series and observations by position only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.series_keys import PERIOD, REGION, attribute_text, key_code
from statloom.operators.id_sets import (
    to_id_sets,
    id_set_size,
    union_id_sets,
    with_id_set,
)
from statloom.operators.joins import skew_safe_join
from statloom.operators.long_groups import ordered_groups, running_sum
from statloom.sinks.workspace import materialise
from statloom.sources.tables import read_table

_POSITION_KEY = ["delivery_id", "ordinal"]
_ID_RANGE_KEY = ["delivery_id", "first_id"]


def positional_zip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair a delivery's nth record with its nth observation, and flag misaligned pairs.

    This reproduces a loader that numbers the two lists independently. A record with zero or multiple
    observations shifts all later pairs, and those rows have `aligned` set to false.
    """
    records = read_table(spark, input_dir, "sdmx_series").select(
        "delivery_id",
        "record_id",
        key_code(REGION).alias("region_code"),
        attribute_text(PERIOD).alias("period_text"),
        "obs",
    )
    key_sql = "struct(record_id AS key_record_id, region_code, period_text)"
    entry_sql = "struct(record_id AS obs_record_id, one.year_text, one.value_text)"
    keys_and_entries = with_preceding_counts(records).selectExpr(
        "delivery_id",
        f"inline(array(struct(earlier_records + 1 AS ordinal, {key_sql} AS key, NULL AS entry))"
        " || transform(coalesce(obs, array()),"
        f" (one, index) -> struct(earlier_entries + index + 1 AS ordinal, NULL AS key, {entry_sql} AS entry)))",
    )
    # Duplicate records have the same ordinal, so a single shuffle both deduplicates and pairs the lists.
    pairs = keys_and_entries.groupBy(*_POSITION_KEY).agg(
        *(F.any_value(side, True).alias(side) for side in ("key", "entry"))
    )
    is_aligned = F.col("key.key_record_id") == F.col("entry.obs_record_id")
    return pairs.dropna().select(
        *_POSITION_KEY, "key.*", "entry.*", is_aligned.alias("aligned")
    )


def with_preceding_counts(records: DataFrame) -> DataFrame:
    """Add `earlier_records` and `earlier_entries`, the distinct counts preceding each record in its delivery.

    To avoid sorting the records, running totals are computed over ranges of 64 ids. Each record takes its
    range's totals and subtracts the records and entries at or after its own bit position.
    """
    at_or_after_mask = "shiftleft(-1L, int(record_id - first_id))"
    return skew_safe_join(
        with_id_set(records), _compute_range_totals(records), _ID_RANGE_KEY
    ).selectExpr(
        *records.columns,
        f"records_so_far - bit_count(range_bits & {at_or_after_mask}) AS earlier_records",
        f"aggregate(by_size, entries_so_far, (rest, part) -> rest - part.size * bit_count(part.bits & {at_or_after_mask}))"
        " AS earlier_entries",
    )


def _compute_range_totals(records: DataFrame) -> DataFrame:
    """Return each id range's bitmap of ids, bitmaps per `obs` size (`by_size`) and inclusive running totals."""
    sizes = records.selectExpr(
        "delivery_id", "record_id", "bigint(coalesce(array_size(obs), 0)) AS size"
    )
    ranges = (
        union_id_sets(to_id_sets(sizes))
        .groupBy(*_ID_RANGE_KEY)
        .agg(
            F.bit_or("id_bits").alias("range_bits"),
            F.collect_list(F.struct("size", F.col("id_bits").alias("bits"))).alias(
                "by_size"
            ),
            F.sum(F.col("size") * id_set_size()).alias("entries"),
        )
    )
    totals = ordered_groups(
        materialise(ranges, "id-ranges"), ["delivery_id"], ["first_id"]
    ).with_columns(
        records_so_far=running_sum(F.bit_count("range_bits")),
        entries_so_far=running_sum(F.col("entries")),
    )
    return totals.rows()
