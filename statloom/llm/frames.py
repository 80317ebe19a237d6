"""DataFrame helpers for pass-through columns, row-wise Python UDFs and broadcast joins."""

from collections.abc import Callable, Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from statloom.operators.parsing import with_columns_evaluated_once

BROADCAST_BYTES_SETTING = "spark.statloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
# Approximate size in a hash table of a row with a few numeric columns.
NARROW_ROW_BYTES = 64
_ROW_CONVERSION_BATCH_SIZE = 256


def to_valid_text(column: str | Column) -> Column:
    """Sanitise text for Python by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def to_utf8_bytes(column: str | Column) -> Column:
    """Return the UTF-8 bytes of `to_valid_text(column)`."""
    return to_valid_text(column).cast("binary")


def nest_columns(
    df: DataFrame, *working_columns: str | Column, without: Collection[str] = ()
) -> DataFrame:
    """Select `working_columns` and nest the input columns in a `row` struct to avoid name collisions."""
    passthrough = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in without
    ]
    return df.select(F.struct(*passthrough).alias("row"), *working_columns)


def unnest_columns(nested: DataFrame, *results: str | Column) -> DataFrame:
    """Restore the columns nested in `row`. Each of `results` replaces a column of the same name or is appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in nested.schema["row"].dataType.names
    }
    columns.update(zip(nested.select(*results).columns, results, strict=True))
    return nested.select(*columns.values())


def unnest_with_fields(nested: DataFrame, record: Column) -> DataFrame:
    """Call `unnest_columns` with the fields of the `record` struct, which downstream filters won't recompute."""
    df = with_columns_evaluated_once(nested, record=record)
    return unnest_columns(
        df,
        *(
            F.col("record")[name].alias(name)
            for name in df.schema["record"].dataType.names
        ),
    )


def row_wise_arrow_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap a per-row function in an Arrow UDF that converts each batch to Python objects in small chunks."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = []
        for offset in range(0, len(columns[0]), _ROW_CONVERSION_BATCH_SIZE):
            values = (
                column.slice(offset, _ROW_CONVERSION_BATCH_SIZE).to_pylist()
                for column in columns
            )
            chunks.append(pa.array(list(map(function, *values)), arrow_type))
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type)


def fits_broadcast(df: DataFrame, *wide_columns: str) -> bool:
    """Run a job to check if `df` is small enough to broadcast. `wide_columns` are its string or binary columns."""
    row_bytes = sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in wide_columns),
        F.lit(NARROW_ROW_BYTES),
    )
    limit = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame, *wide_columns: str) -> DataFrame:
    """Add a broadcast hint if `df` passes `fits_broadcast`, to avoid shuffling the text on the join's other side."""
    return F.broadcast(df) if fits_broadcast(df, *wide_columns) else df
