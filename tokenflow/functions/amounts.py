"""Raw token amounts: validation, exact decimals and scaling to whole tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TYPE = T.DecimalType(38, 0)
RAW_DIGITS = 38
DIGITS_PATTERN = r"^[0-9]+$"


def is_digit_string(value: Column) -> Column:
    """True for a non-empty string of ASCII digits (null stays null)."""
    return value.rlike(DIGITS_PATTERN)


def strip_leading_zeros(value: Column) -> Column:
    """Canonical digits: no leading zeros, ``'0'`` for zero."""
    return F.regexp_replace(value, r"^0+(?=[0-9])", "")


def raw_amount(value: Column) -> Column:
    """A digit string as ``decimal(38,0)``.

    Fails (ANSI mode) when the amount has more than 38 digits, so that a
    report never silently drops a transfer; see :mod:`tokenflow.functions.wide`
    for amounts of any uint256 size.
    """
    return value.cast(RAW_TYPE)


def raw_amount_if_fits(value: Column) -> Column:
    """``decimal(38,0)`` when the canonical digits fit in 38 places, else null."""
    digits = strip_leading_zeros(value)
    return F.when(F.length(digits) <= RAW_DIGITS, digits.cast(RAW_TYPE))


def negate(raw: Column) -> Column:
    """Exact negation of a raw decimal amount."""
    return (F.lit(0) - raw).cast(RAW_TYPE)


def scale(raw: Column, decimals: int | Column = 18) -> Column:
    """Raw units to whole tokens, as a double (scaled last, after exact sums)."""
    if isinstance(decimals, int):
        return raw.cast("double") / F.lit(float(10 ** decimals))
    return raw.cast("double") / F.pow(F.lit(10.0), decimals.cast("double"))
