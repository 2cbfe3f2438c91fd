"""Monetary amounts are stored as doubles but summed as decimals, so totals do not depend on row order.

An *exact* amount or total is a struct with two fields. ``fine`` is a decimal with scale 12. Amounts of 10^14 or
more, where a double loses cent precision, use the double overflow field ``vast`` instead. This includes every
finite amount without overflow, regardless of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_AMOUNT = "decimal(26,12)"
_TOTAL = "decimal(38,12)"
_OVERFLOW_THRESHOLD = 1e14
_EXACT_FIELDS = ("fine", "vast")

EXACT_TYPE = f"struct<fine:{_TOTAL},vast:double>"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _make_exact_struct(decimal_part: Column, overflow_part: Column) -> Column:
    return F.struct(decimal_part.alias("fine"), overflow_part.alias("vast"))


def to_exact(amount: Column | str, multiplier: Column | None = None) -> Column:
    """Convert an amount to an exact struct, applying an optional integer ``multiplier``. A null amount counts as 0."""
    amount = _to_column(amount)
    decimal_part = (
        F.when(F.abs(amount) < _OVERFLOW_THRESHOLD, amount).otherwise(0.0).cast(_AMOUNT)
    )
    overflow_part = F.when(F.abs(amount) >= _OVERFLOW_THRESHOLD, amount).otherwise(0.0)
    if multiplier is not None:
        decimal_part = decimal_part * multiplier.cast("int")
        overflow_part = overflow_part * multiplier
    return _make_exact_struct(decimal_part.cast(_TOTAL), overflow_part)


def add(exact_amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum exact structs field by field, as an aggregate or over ``window`` if given."""
    sums = [F.sum(_to_column(exact_amount)[field]) for field in _EXACT_FIELDS]
    return _make_exact_struct(
        *(field_sum if window is None else field_sum.over(window) for field_sum in sums)
    )


def split(prefix: str, amount: Column | str) -> dict[str, Column]:
    """Split an amount into two numeric columns for operators that can only sum numbers; see ``combine_parts``."""
    return {f"{prefix}_{field}": to_exact(amount)[field] for field in _EXACT_FIELDS}


def combine_parts(prefix: str) -> Column:
    """Rebuild an exact struct from the columns produced by ``split``."""
    return _make_exact_struct(*(F.col(f"{prefix}_{field}") for field in _EXACT_FIELDS))


def is_zero(exact_total: Column | str) -> Column:
    """Return whether both fields of an exact total are zero."""
    return (_to_column(exact_total)["fine"] == 0) & (
        _to_column(exact_total)["vast"] == 0
    )


def round_to_cents(exact_total: Column | str) -> Column:
    """Convert an exact total to a double, rounded half up to cents."""
    return (
        F.round(_to_column(exact_total)["fine"], 2).cast("double")
        + _to_column(exact_total)["vast"]
    )


def grand_total(exact_total: Column | str) -> Column:
    """Sum exact totals across rows and round half up to cents. Returns 0 for empty input."""
    return F.coalesce(round_to_cents(add(exact_total)), F.lit(0.0))


def total(amount: Column | str) -> Column:
    """Sum amounts exactly across rows and round half up to cents. Returns 0 for empty input."""
    return grand_total(to_exact(amount))


def mean(exact_total: Column, count: Column) -> Column:
    """Return the mean of non-negative amounts, rounded half up to cents.

    Decimal division would round to six places first, turning 1.0049996 into 1.01. Subtracting the remainder
    makes the division exact. Only whole half cents affect rounding, so the total is first truncated to three places.
    """
    numerator = F.floor(exact_total["fine"], 3) * 200 + count
    denominator = count * 2
    cents = (numerator - numerator % denominator) / denominator
    return F.round(cents / 100, 2).cast("double") + F.round(
        exact_total["vast"] / count, 2
    )


def is_finite(amount: Column) -> Column:
    """Return whether an amount is finite. NaN fails the check because Spark orders it above infinity."""
    return (amount > float("-inf")) & (amount < float("inf"))
