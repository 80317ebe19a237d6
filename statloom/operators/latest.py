"""Deduplicate to one row per key.

Spark applies the rank limit within each map task before the shuffle. Even for a key with a billion duplicates,
the reduce task therefore receives at most one row per map task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from statloom.operators.parsing import repartition_if_small
from statloom.sinks.workspace import materialise


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `order_by` values for each key."""
    return _keep_first(df, keys, [f"{name} DESC" for name in order_by])


def keep_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the smallest `order_by` values for each key."""
    return _keep_first(df, keys, order_by)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows that share a key are identical. Unlike `distinct`, this compares only keys."""
    return _keep_first(df, keys, keys[-1:])


def with_latest_document(
    catalog: DataFrame, documents: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Join each source to its latest page or file; the document columns are null if it has none.

    The last `order_by` column must be the document id. The latest ids are selected from a narrow projection and
    materialised so that Spark knows their size. Unless the result is very large, Spark then broadcasts it, and the
    older documents are never shuffled.
    """
    id_col = order_by[-1]
    latest_ids = keep_latest(
        documents.select("source_id", *order_by), ["source_id"], order_by
    ).select("source_id", id_col)
    sources = materialise(
        catalog.join(latest_ids, "source_id", "left"), "newest-documents"
    )
    matched = repartition_if_small(
        documents.drop("source_id").join(sources, id_col), read_from=documents
    )
    return matched.unionByName(
        sources.where(f"{id_col} IS NULL"), allowMissingColumns=True
    )


def _keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{rank_expr} AS _rank").where("_rank = 1").drop("_rank")
