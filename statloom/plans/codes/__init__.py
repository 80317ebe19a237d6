"""Code list jobs: integrity checks, usage, history and hierarchies."""

from statloom.plans.codes.checks import (
    codelist_integrity,
    codelist_pattern_match,
    concept_per_position,
    member_usage,
)
from statloom.plans.codes.dimensions import (
    code_hierarchy_closure,
    code_label_history,
    goods_hierarchy_rollup,
)

__all__ = [
    "code_hierarchy_closure",
    "code_label_history",
    "codelist_integrity",
    "codelist_pattern_match",
    "concept_per_position",
    "goods_hierarchy_rollup",
    "member_usage",
]
