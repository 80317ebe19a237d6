"""Tests for parsing and normalising dates, months, numbers and region labels."""

from datetime import date
from random import Random

from pyspark.sql import functions as F

from statloom.functions.dates import (
    MONTH_NAMES,
    month_from_index,
    month_index,
    parse_date,
    parse_month,
    utc_date,
)
from statloom.functions.numbers import parse_number
from statloom.functions.regions import is_region, normalise_name
from tests import brute_force
from tests.odd_tables import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.support import to_tuples, parse_utc


def evaluate(spark, column_func, values, data_type: str = "string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(to_tuples(df.select("value", column_func(F.col("value")))))


def test_parse_number_matches_reference(spark):
    rng = Random(0)
    random_inputs = [
        "".join(rng.choices("0123   ,.+-e\t", k=rng.randrange(7))) for _ in range(5000)
    ]
    inputs = [*EDGE_CASE_NUMBERS, *random_inputs, "Infinity", "1d", "0x1"]
    assert evaluate(spark, parse_number, inputs) == {
        text: brute_force.number(text) for text in inputs
    }
    assert set(
        evaluate(spark, parse_number, ["1 234,5", "1 234.50", "+1 234,500"]).values()
    ) == {1234.5}


def test_parse_date_matches_reference(spark):
    years = (1899, 1900, 2000, 2023, 2024, 2099, 2100)
    inputs = EDGE_CASE_DATES + [
        f"{day:02}.{month:02}.{year}"
        for day in range(33)
        for month in range(14)
        for year in years
    ]
    assert evaluate(spark, parse_date, inputs) == {
        text: brute_force.day(text) for text in inputs
    }


def test_month_parsing_and_index_round_trip(spark):
    months = evaluate(
        spark,
        lambda name: parse_month(F.lit("2024"), name),
        [*MONTH_NAMES, "Май", "май ", None],
    )
    assert (
        list(months.values())
        == [date(2024, month, 1) for month in range(1, 13)] + [None] * 3
    )
    dates = [date(1900, 1, 1), date(2024, 12, 31)]
    month_starts = evaluate(
        spark, lambda date_col: month_from_index(month_index(date_col)), dates, "date"
    )
    assert month_starts == {day: day.replace(day=1) for day in dates}


def test_utc_date_ignores_session_time_zone(spark, cluster_like):
    timestamps = [
        parse_utc("2024-06-30T23:59:59.999999"),
        parse_utc("2024-07-01"),
        parse_utc("1969-12-31T23:59:59.5"),
    ]
    assert evaluate(spark, utc_date, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }


def test_region_label_detection_and_normalisation(spark):
    expected = {
        "НАША ФЕДЕРАЦИЯ": False,
        "ЮЖНЫЙ ОКРУГ": False,
        "ЮЖНЫЙ ОКРУГ ": True,
        "Малый округ": True,
        None: None,
    }
    assert evaluate(spark, is_region, expected) == expected
    assert list(evaluate(spark, normalise_name, [" ЗЕЛЁНАЯ  Обл. (2)"]).values()) == [
        "зеленая область 2"
    ]
