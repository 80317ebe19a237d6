"""Regional amounts from archived region-by-date sheets."""

from statloom.plans.matrices.growth import (
    matrix_currency_conversion,
    matrix_growth_and_share,
    matrix_real_growth,
)
from statloom.plans.matrices.reconcile import matrix_rollup_reconcile
from statloom.plans.matrices.region_names import region_name_matching
from statloom.plans.matrices.reshape import dense_grid, matrix_unpivot
from statloom.plans.matrices.two_way import matrix_two_way_fill

__all__ = [
    "dense_grid",
    "matrix_currency_conversion",
    "matrix_growth_and_share",
    "matrix_real_growth",
    "matrix_rollup_reconcile",
    "matrix_two_way_fill",
    "matrix_unpivot",
    "region_name_matching",
]
