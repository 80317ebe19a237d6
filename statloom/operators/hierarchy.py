"""Resolve the ancestors of codes in classification hierarchies of any size and depth, with cycle detection."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.codelists import DATASET_CODE
from statloom.sinks.parquet import overwrite_with_totals
from statloom.sinks.workspace import new_temp_folder

_TREE_KEY = ["dataset_id", "concept"]


def ancestor_paths(codes: DataFrame) -> DataFrame:
    """Follow `parent_code` to build each code's ancestor `path`, starting with itself, and a `meets_cycle` flag.

    A path ends before a parent that is null, unknown or already visited. Each iteration extends an unfinished path
    with the whole path of its next code (pointer jumping), so a path of n codes takes about log2(n) joins. An
    iteration writes only the paths that it extended, which also truncates the lineage.
    """
    temp_folder = new_temp_folder(codes.sparkSession, "ancestors")
    # The next code to visit; null once the path is finished.
    next_code = F.col("next_code")
    extended = codes.selectExpr(
        *DATASET_CODE,
        "array(code) AS path",
        "parent_code AS next_code",
        "false AS meets_cycle",
    )
    finished: list[DataFrame] = []
    while True:
        step_folder = f"{temp_folder}/step-{len(finished)}"
        stored, totals = overwrite_with_totals(
            extended, step_folder, unfinished=F.count(next_code)
        )
        finished.append(stored.where(next_code.isNull()))
        paths = reduce(DataFrame.unionByName, finished)
        if not totals["unfinished"]:
            return paths.drop("next_code")
        unfinished = stored.where(next_code.isNotNull())
        extended = _extend_paths(unfinished, paths.unionByName(unfinished))


def _extend_paths(unfinished: DataFrame, all_paths: DataFrame) -> DataFrame:
    suffixes = all_paths.select(
        *_TREE_KEY,
        F.col("code").alias("next_code"),
        F.struct("path", "next_code", "meets_cycle").alias("onward"),
    )
    path_suffix = F.coalesce("onward.path", F.array())
    # Each code has one parent, so once a code repeats, all subsequent codes have already been visited.
    meets_cycle = F.arrays_overlap("path", path_suffix) | F.coalesce(
        "onward.meets_cycle", F.lit(False)
    )
    return unfinished.join(suffixes, [*_TREE_KEY, "next_code"], "left").select(
        *DATASET_CODE,
        F.array_union("path", path_suffix).alias("path"),
        F.when(~meets_cycle, F.col("onward.next_code")).alias("next_code"),
        meets_cycle.alias("meets_cycle"),
    )
