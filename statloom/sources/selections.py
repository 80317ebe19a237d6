"""Parse saved selections: JSON requests for a slice of a dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.operators.parsing import with_columns_evaluated_once

# Maps each output column to its array field in the selection JSON.
LIST_FIELDS = {
    "line_ids": "lineObjectIds",
    "column_ids": "columnObjectIds",
    "filters": "selectedFilterIds",
}

# Elements are read as variants, since a string schema would coerce any JSON value to a string.
_SCHEMA = ", ".join(
    [*(f"{field} array<variant>" for field in LIST_FIELDS.values()), "unparsed string"]
)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def read_selections(selections: DataFrame) -> DataFrame:
    """Replace `json_text` with a `readable` flag and the arrays `line_ids`, `column_ids` and `filters`.

    A selection is readable if it is exactly one JSON object and its arrays contain only strings and nulls. An array
    is empty if its field is missing or null, or if the selection isn't readable.
    """
    text = F.col("json_text")
    parsed = with_columns_evaluated_once(
        selections, parsed=F.from_json(text, _SCHEMA, _STRICT_JSON)
    )
    arrays = {
        name: F.coalesce(F.col("parsed")[field], F.array())
        for name, field in LIST_FIELDS.items()
    }
    has_only_strings = F.forall(
        F.concat(*arrays.values()),
        lambda x: F.schema_of_variant(x).isin("STRING", "VOID"),
    )
    is_readable = (
        _is_single_json_object(text)
        & F.col("parsed.unparsed").isNull()
        & has_only_strings
    )
    validated = with_columns_evaluated_once(
        parsed, readable=is_readable.eqNullSafe(True)
    )
    array_columns = [
        F.when(F.col("readable"), values.cast("array<string>"))
        .otherwise(F.array())
        .alias(name)
        for name, values in arrays.items()
    ]
    return validated.select(
        *selections.drop("json_text").columns, "readable", *array_columns
    )


def _is_single_json_object(text: Column) -> Column:
    """Check for exactly one JSON object. Spark stops after the first value unless the text is wrapped in an array."""
    wrapped_length, padded_length = (
        F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))
        for suffix in ("]", ",0]")
    )
    return text.rlike(r"\A\s*\{") & (wrapped_length == 1) & (padded_length == 2)
