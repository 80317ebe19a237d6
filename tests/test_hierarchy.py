"""Tests for ancestor traversal in classification hierarchies."""

from random import Random

from statloom.operators.hierarchy import ancestor_paths
from tests.support import assert_same_rows


def build_hierarchies() -> dict[str, dict[str, str | None]]:
    rng = Random(2)
    return {
        "chain": {str(code): str(code + 1) for code in range(70)},
        "ring": {str(code): str((code + 1) % 11) for code in range(11)},
        "tangle": {
            str(code): rng.choice([None, "", *map(str, range(45))])
            for code in range(40)
        },
        "odd": {"": "", "a": "", "b": None},
    }


def walk_ancestors(code: str, parents: dict[str, str | None]) -> tuple[list[str], bool]:
    path = [code]
    while parents[path[-1]] in parents:
        if parents[path[-1]] in path:
            return path, True
        path.append(parents[path[-1]])
    return path, False


def test_ancestor_paths_match_reference_traversal(spark):
    rows = [
        (1, concept, *edge)
        for concept, parents in build_hierarchies().items()
        for edge in parents.items()
    ]
    codes_df = spark.createDataFrame(
        rows, "dataset_id bigint, concept string, code string, parent_code string"
    )
    expected = [
        (1, concept, code, *walk_ancestors(code, build_hierarchies()[concept]))
        for _, concept, code, _ in rows
    ]
    assert_same_rows(ancestor_paths(codes_df), expected)
