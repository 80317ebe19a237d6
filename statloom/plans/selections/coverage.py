"""Check whether replies contain the data that their selections requested."""

from math import prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.numbers import is_number
from statloom.functions.series_keys import PERIOD, REGION, TYPE
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.plans.sdmx.load import get_latest_readable_replies
from statloom.plans.selections.members import ROLES, resolve_selected_codes
from statloom.sources.sdmx_messages import read_messages
from statloom.sources.selections import read_selections
from statloom.sources.tables import read_table_repartitioned, read_table

# Separates the four parts of a cell key. XML can't contain it, and strings deduplicate faster than structs.
_KEY_SEPARATOR = "\0"


def selection_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each selection with members in all four roles, compare its cells with its latest readable reply.

    A cell is a combination of region, type, month and year. Requested cells are counted without being
    enumerated: a delivered cell counts as requested if all four of its key parts were selected.
    """
    selections = read_selections(read_table(spark, input_dir, "selections"))
    requests = resolve_selected_codes(
        selections, read_table(spark, input_dir, "dimension_members")
    ).withColumn(
        "requested", prod(F.size(f"{role}_codes").cast("bigint") for role in ROLES)
    )
    messages = read_messages(
        read_table_repartitioned(spark, input_dir, "sdmx_messages"), ["series"]
    )
    cells = F.array_distinct(
        F.array_compact(F.flatten(F.transform("series", _delivered_cells)))
    )
    replies = get_latest_readable_replies(messages.withColumn("cells", cells), "cells")

    cell_key_parts = F.transform("cells", lambda cell: F.split(cell, _KEY_SEPARATOR))
    coverage = with_columns_evaluated_once(
        requests.where(F.col("requested") > 0).join(replies, "selection_id", "left"),
        delivered=_count(F.filter(cell_key_parts, _is_requested)),
    )
    return coverage.select(
        "selection_id",
        "message_id",
        "requested",
        "delivered",
        (F.col("requested") - F.col("delivered")).alias("missing"),
        (_count(F.col("cells")) - F.col("delivered")).alias("unrequested"),
    )


def _delivered_cells(record: Column) -> Column:
    """Build the cell key for each Obs in a series, or null if a key part is missing or the value is invalid."""
    codes = record["series_key"]["code"]
    texts = [
        F.get(codes, REGION - 1),
        F.get(codes, TYPE - 1),
        F.get(record["attrs"]["attr_text"], PERIOD - 1),
    ]
    prefix = F.concat(*(F.concat(text, F.lit(_KEY_SEPARATOR)) for text in texts))
    return F.transform(
        record["obs"],
        lambda obs: F.when(
            is_number(obs["value_text"]), F.concat(prefix, obs["year_text"])
        ),
    )


def _is_requested(texts: Column) -> Column:
    return F.least(
        *(
            F.array_contains(f"{role}_codes", texts[index])
            for index, role in enumerate(ROLES)
        )
    )


def _count(items: Column) -> Column:
    return F.coalesce(F.array_size(items), F.lit(0)).cast("bigint")
