"""Tests for reconciling roll-up totals against their regions with exact, arbitrary-precision arithmetic."""

from decimal import Decimal, localcontext
from random import Random

from statloom.plans.matrices import matrix_rollup_reconcile
from tests.support import assert_same_rows, write_input_tables, parse_utc


def run_reconciliation(spark, tmp_path, columns: list[tuple[str, str, str]]):
    """Reconcile a sheet in which each column holds a district total and the values of its two regions."""
    cells = [["01.01.2020"] * len(columns), *map(list, zip(*columns))]
    labels = [None, "ДАЛЬНИЙ ОКРУГ", "Край", "Область"]
    rows = [
        (1, row_no, 1, parse_utc("2024-01-01"), *row)
        for row_no, row in enumerate(zip(labels, cells), 2)
    ]
    result_df = matrix_rollup_reconcile(
        spark, write_input_tables(tmp_path, sheet_rows=rows * 2)
    )
    return result_df.select("col_pos", "stated", "summed", "missing_cells", "agrees")


def test_large_numbers_and_tolerance_boundary(spark, tmp_path):
    columns = [
        ("1" + "0" * 23, "9" * 23, "1"),
        ("0,0499999999999999", "x", ""),
        ("0,05", "0", "-0"),
        ("1 000,1", "+1" + "0" * 60, "-" + "9" * 57 + "000"),
        ("2" + "0" * 40, "9" * 40, "9" * 40),
        ("no number", "1", "1"),
    ]
    expected = [
        (1, 1e23, 1e23, 0, True),
        (2, 0.05, 0.0, 2, True),
        (3, 0.05, 0.0, 0, False),
        (4, 1000.1, 1000.0, 0, False),
        (5, 2e40, 2e40, 0, False),
    ]
    assert_same_rows(run_reconciliation(spark, tmp_path, columns), expected)


def test_random_sums_match_decimal_arithmetic(spark, tmp_path):
    rng = Random(0)
    columns, expected = [], []
    with localcontext(prec=300):
        for position in range(1, 300):
            bounds = (10 ** rng.randint(1, 70) for _ in range(2))
            region_values = [
                Decimal(rng.randint(-bound, bound)).scaleb(-rng.randint(0, 45))
                for bound in bounds
            ]
            discrepancy = Decimal("0.05") + Decimal(rng.randint(-1, 1)).scaleb(
                -rng.randint(2, 50)
            )
            stated_total = sum(region_values) + rng.choice([-1, 1]) * discrepancy
            columns.append(
                tuple(f"{number:f}" for number in (stated_total, *region_values))
            )
            expected.append(
                (
                    position,
                    float(stated_total),
                    float(sum(region_values)),
                    0,
                    discrepancy < Decimal("0.05"),
                )
            )
    assert_same_rows(run_reconciliation(spark, tmp_path, columns), expected)
