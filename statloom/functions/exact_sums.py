"""Exact arbitrary-precision sums for numbers that don't fit any decimal type.

A number is an array of limbs, each with an 18-digit value (`amount`) and a position (`place`). Position 0 ends at the
sixth decimal place, so a typical number fits in one limb. Limbs at the same position can be summed like any other
column, without carry propagation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.functions.numbers import normalise_number

_LIMB_DIGITS = 18
_DECIMALS = 6
_AMOUNT_TYPE = "decimal(38, 0)"


def limb_positions(normalised: Column) -> Column:
    """Return the limb positions spanned by a `normalise_number` result; only position 0 for null."""
    whole, fraction = _parts(normalised)
    highest = F.ceil((F.length(whole) - (_LIMB_DIGITS - _DECIMALS)) / _LIMB_DIGITS)
    lowest = F.floor((_DECIMALS - F.length(fraction)) / _LIMB_DIGITS)
    return F.sequence(
        F.least(lowest, F.lit(0)).cast("int"), F.greatest(highest, F.lit(0)).cast("int")
    )


def limb_value_at(normalised: Column, position: Column) -> Column:
    """Return the signed limb value of a `normalise_number` result at one of its `limb_positions`; 0 for null."""
    whole, fraction = _parts(normalised)
    padding = F.lit("0" * _LIMB_DIGITS)
    digits = F.concat(padding, whole, fraction, padding)
    amount = F.substring(
        digits, F.length(whole) + _DECIMALS - position * _LIMB_DIGITS + 1, _LIMB_DIGITS
    ).cast("bigint")
    return (
        F.when(normalised.startswith("-"), -amount)
        .otherwise(F.coalesce(amount, F.lit(0)))
        .cast(_AMOUNT_TYPE)
    )


def to_limbs(text: Column) -> Column:
    """Convert a valid numeric string to an array of limbs."""
    normalised = normalise_number(text)
    return F.transform(
        limb_positions(normalised),
        lambda pos: _make_limb(pos, limb_value_at(normalised, pos)),
    )


def negate_limbs(limbs: Column) -> Column:
    """Return the limbs of the negated number."""
    return F.transform(
        limbs, lambda limb: _make_limb(limb["place"], 0 - limb["amount"])
    )


def sum_sign(limbs: Column) -> Column:
    """Return the exact sign (-1, 0 or 1) of the sum of all limbs."""
    return F.signum(_sum_leading_limbs(limbs)["amount"])


def sum_as_double(limbs: Column) -> Column:
    """Return the sum of all limbs as a double, rounding only at the end."""

    def to_double(total: Column) -> Column:
        exponent = total["place"] * _LIMB_DIGITS - _DECIMALS
        return F.concat_ws(
            "E", total["amount"].cast("string"), exponent.cast("string")
        ).cast("double")

    return F.transform(F.array(_sum_leading_limbs(limbs)), to_double)[0]


def _sum_leading_limbs(limbs: Column) -> Column:
    """Sum limbs from most to least significant, until the total is large enough that the rest are negligible."""

    def add_limb(acc: Column, limb: Column) -> Column:
        amount = acc["amount"]
        return (
            F.when(
                acc["place"] == limb["place"],
                _make_limb(limb["place"], amount + limb["amount"]),
            )
            .when(
                F.abs(amount) < 10**_LIMB_DIGITS * 9,
                _make_limb(limb["place"], amount * 10**_LIMB_DIGITS + limb["amount"]),
            )
            .otherwise(acc)
        )

    return F.aggregate(
        F.sort_array(limbs, asc=False), _make_limb(F.lit(0), F.lit(0)), add_limb
    )


def _make_limb(position: Column, amount: Column) -> Column:
    return F.struct(position.alias("place"), amount.cast(_AMOUNT_TYPE).alias("amount"))


def _parts(normalised: Column) -> tuple[Column, Column]:
    whole = F.substring_index(normalised, ".", 1)
    return F.ltrim(whole, F.lit("+-")), F.substr(normalised, F.length(whole) + 2)
