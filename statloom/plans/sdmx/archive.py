"""Decode and validate the archive of SDMX series records.

A document lists a series' months as consecutive records with the same key. Keys are therefore decoded once
per set of adjacent records, and only the result is joined back to the records' observations.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.dates import month_number, parse_month, parse_year
from statloom.functions.numbers import parse_number
from statloom.functions.series_keys import (
    GOODS,
    PERIOD,
    REGION,
    TYPE,
    attribute_text,
    first_with_concept,
    key_code,
)
from statloom.operators.codelists import (
    PANEL_DIMENSIONS,
    code_entries,
    decode_records,
    delivery_labels,
    key_columns,
)
from statloom.operators.id_sets import (
    to_id_sets,
    join_id_sets,
    id_set_size,
    union_id_sets,
)
from statloom.operators.latest import deduplicate_by_key
from statloom.operators.observations import explode_obs_entries
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.session import run_concurrently
from statloom.sinks.parquet import overwrite, write_report
from statloom.sinks.workspace import new_shared_folder
from statloom.sources.tables import read_table_repartitioned, read_table

# Map each output column to the SDMX concepts that may supply it.
KEY_CONCEPTS = {
    "region_code": ("s_AREA", "s_TERR"),
    "type_code": ("s_KIND",),
    "goods_code": ("s_GOODS",),
}
TEXT_CONCEPTS = {"unit_text": "EI", "period_text": "PERIOD", "note_text": "NOTE"}

# Rejection reasons and their SQL conditions. The first matching rule takes precedence.
REJECTION_RULES = {
    "no_obs": "obs_pos = 0",
    "bad_key": "region_code IS NULL OR type_code IS NULL",
    "unknown_region": "NOT region_known",
    "unknown_type": "NOT type_known",
    "bad_year": "year IS NULL",
    "bad_month": "month IS NULL",
    "bad_number": "value IS NULL",
}


def archive_decode(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the monthly panel for the whole archive, decoding each record with its own delivery's code lists.

    Records with an unknown region or type are dropped; an unknown goods code only leaves `goods` null. Decoded
    keys are written to `keys` with a `dropped` flag, and the number of dropped records is logged.
    """
    records = read_table(spark, input_dir, "sdmx_series")
    code_lists = read_table_repartitioned(spark, input_dir, "code_lists")
    dimensions = {**PANEL_DIMENSIONS, "goods": GOODS}
    is_dropped = F.expr("NOT (region_known AND type_indicator_known)")
    keys = write_report(
        _decode_keys(records, code_lists, dimensions).withColumn("dropped", is_dropped),
        f"{output_dir or new_shared_folder(spark, 'decoded-archive')}/keys",
        records=F.sum(id_set_size()),
        dropped_for_unknown_codes=F.sum(F.when(is_dropped, id_set_size())),
    )
    return (
        explode_obs_entries(
            join_id_sets(_get_record_contents(records), keys.where("NOT dropped"))
        )
        .select(
            "record_id",
            "obs_pos",
            *dimensions,
            parse_number(F.col("value_text")).alias("indicator_value"),
            parse_month(F.col("year_text"), F.col("period")).alias("date_from"),
        )
        .withColumn("date_to", F.last_day("date_from"))
    )


def observation_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the archive's entries and return the rejected ones with their rejection reason.

    A single pass writes typed values to `entries/outcome=accepted` and raw values to
    `entries/outcome=refused`. The job fails if their combined entry count doesn't match the input's.
    """
    records = read_table(spark, input_dir, "sdmx_series")
    code_lists = read_table_repartitioned(spark, input_dir, "code_lists")
    goods_code = F.coalesce(key_code(GOODS), F.lit("")).alias("goods_code")
    keys = _decode_keys(
        records, code_lists, {"region": REGION, "type": TYPE}, "dataset_id", goods_code
    )
    validated = _validate_entries(
        explode_obs_entries(
            join_id_sets(_get_record_contents(records), keys), keep_empty=True
        )
    )

    entries_dir = (
        f"{output_dir or new_shared_folder(spark, 'observation-quarantine')}/entries"
    )
    stored, expected_count = run_concurrently(
        spark,
        partial(overwrite, validated, entries_dir, ["outcome"]),
        partial(_count_entries, records),
    )
    written_count = stored.where("obs_pos > 0").count()
    if written_count != expected_count:
        raise ValueError(
            f"{entries_dir} holds {written_count} entries, but the input has {expected_count}"
        )
    return stored.where("outcome = 'refused'").select(
        "record_id", "obs_pos", "delivery_id", "reason", "value_text"
    )


def key_by_concept(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each record's keys and attributes into columns, matching by concept rather than position."""
    codes = (
        first_with_concept("series_key", *concepts)["code"].alias(name)
        for name, concepts in KEY_CONCEPTS.items()
    )
    attrs = (
        first_with_concept("attrs", concept)["attr_text"].alias(name)
        for name, concept in TEXT_CONCEPTS.items()
    )
    records = read_table(spark, input_dir, "sdmx_series").select(
        "record_id", "dataset_id", *codes, *attrs
    )
    return deduplicate_by_key(records, ["record_id"]).withColumn(
        "month_no", month_number(F.col("period_text"))
    )


def _decode_keys(
    records: DataFrame,
    code_lists: DataFrame,
    dimensions: Mapping[str, int],
    *extra_cols: Column | str,
) -> DataFrame:
    """Group the records' keys into id sets and look up their labels."""
    keys = union_id_sets(
        to_id_sets(
            records.select(
                "record_id", "delivery_id", *key_columns(dimensions), *extra_cols
            )
        )
    )
    return decode_records(keys, delivery_labels(code_entries(code_lists)), dimensions)


def _get_record_contents(records: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        records.select("record_id", attribute_text(PERIOD).alias("period"), "obs"),
        ["record_id"],
    )


def _validate_entries(entries: DataFrame) -> DataFrame:
    """Set each entry's `outcome`, with typed values if accepted, or a `reason` and raw values if rejected."""
    parsed = with_columns_evaluated_once(
        entries,
        year=parse_year(F.col("year_text")),
        month=month_number(F.col("period")),
        value=parse_number(F.col("value_text")),
    )
    reason = F.coalesce(
        *(
            F.when(F.expr(condition), name)
            for name, condition in REJECTION_RULES.items()
        )
    )
    is_accepted = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        "record_id",
        "obs_pos",
        "delivery_id",
        "dataset_id",
        "region_code",
        "type_code",
        "goods_code",
        F.when(is_accepted, F.make_date("year", "month", F.lit(1))).alias(
            "month_start"
        ),
        F.when(is_accepted, F.col("value")).alias("value"),
        "reason",
        *(
            F.when(~is_accepted, F.col(raw_col)).alias(raw_col)
            for raw_col in ("period", "year_text", "value_text")
        ),
        F.when(is_accepted, "accepted").otherwise("refused").alias("outcome"),
    )


def _count_entries(records: DataFrame) -> int:
    sizes = union_id_sets(
        to_id_sets(records.select("record_id", F.array_size("obs").alias("entries")))
    )
    return (
        sizes.agg(F.sum(F.col("entries").cast("bigint") * id_set_size())).first()[0]
        or 0
    )
