"""Bitmap sets of record ids, for exact deduplication without shuffling or storing every record.

Consecutive records usually have the same values in all columns that a count or lookup depends on. Such records share
one row, with a bitmap covering 64 consecutive ids. Setting a bit is idempotent, so duplicates are removed regardless
of arrival order or batching. If no nearby records share values, this is equivalent to a `distinct`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_SET_COLUMNS = ["first_id", "id_bits"]
ID_SET_SCHEMA = "first_id bigint, id_bits bigint"


def with_id_set(records: DataFrame) -> DataFrame:
    """Add a singleton id set containing each row's `record_id`."""
    return records.selectExpr(
        "*",
        "record_id & -64 AS first_id",
        "shiftleft(1L, int(record_id & 63)) AS id_bits",
    )


def to_id_sets(records: DataFrame) -> DataFrame:
    """Replace `record_id` with a singleton id set."""
    return with_id_set(records).drop("record_id")


def union_id_sets(sets: DataFrame) -> DataFrame:
    """Union the id sets, grouping by all columns except `id_bits`."""
    return sets.groupBy(*(name for name in sets.columns if name != "id_bits")).agg(
        F.bit_or("id_bits").alias("id_bits")
    )


def id_set_size() -> Column:
    """Return the number of records in a row's id set."""
    return F.bit_count("id_bits")


def explode_id_sets(sets: DataFrame) -> DataFrame:
    """Explode id sets into one row per `record_id`."""
    set_bits = sets.selectExpr("*", "explode(sequence(0, 63)) AS id_bit").where(
        "getbit(id_bits, id_bit) = 1"
    )
    return set_bits.selectExpr("first_id + id_bit AS record_id", "*").drop(
        *ID_SET_COLUMNS, "id_bit"
    )


def join_id_sets(records: DataFrame, sets: DataFrame) -> DataFrame:
    """Inner join records to the id sets that contain them, adding the other columns of `sets`."""
    contains_record = F.expr(
        "first_id = (record_id & -64) AND getbit(id_bits, int(record_id & 63)) = 1"
    )
    return records.join(sets, contains_record).drop(*ID_SET_COLUMNS)
