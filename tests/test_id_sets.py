"""Tests for record deduplication using ID sets."""

from pyspark.sql import functions as F

from statloom.operators.id_sets import (
    to_id_sets,
    explode_id_sets,
    join_id_sets,
    id_set_size,
    union_id_sets,
)
from tests.support import assert_same_rows

IDS = [-(2**63), *range(-130, 700), 2**40, 2**63 - 1]
RECORDS = [(record_id, [None, "a", "b"][record_id // 50 % 3]) for record_id in IDS]


def with_copies(spark):
    return spark.createDataFrame(
        RECORDS + RECORDS[::3] + RECORDS[:1] * 99, "record_id bigint, code string"
    )


def test_id_sets_deduplicate_and_compact_records(spark):
    id_sets_df = union_id_sets(to_id_sets(with_copies(spark)))
    assert_same_rows(
        explode_id_sets(union_id_sets(id_sets_df.unionByName(id_sets_df))), RECORDS
    )
    row_count, record_count = id_sets_df.agg(F.count("*"), F.sum(id_set_size())).first()
    assert record_count == len(RECORDS)
    assert row_count < len(RECORDS) / 20


def test_join_matches_each_record_to_its_id_set(spark):
    records_df = with_copies(spark)
    assert_same_rows(
        join_id_sets(records_df.drop("code"), union_id_sets(to_id_sets(records_df))),
        records_df,
    )
