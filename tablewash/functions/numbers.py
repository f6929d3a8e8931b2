"""Lenient number parsing that never raises, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a fraction alone.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same with an optional exponent.
FLOAT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Spelled-out special values, any case, optional sign.
SPECIAL_FLOAT_TEXT = r"^[+-]?([Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)\z"


def to_int_truncating(col: Column) -> Column:
    """Whole-number value of decimal text, the fraction dropped toward zero.

    ``'+3'`` gives 3, ``'2.7'`` gives 2, ``'.5'`` and ``'-0.5'`` give 0.
    Exponents, separators, words, ``''`` and values outside 32 bits give null.
    """
    integer_part = F.substring_index(col, ".", 1)
    digits = F.when(integer_part.isin("", "+", "-"), F.lit("0")).otherwise(integer_part)
    return F.when(col.rlike(DECIMAL_TEXT), digits.try_cast("int"))


def to_double_plain(col: Column) -> Column:
    """Double value of plain numeric text, or of NaN / Inf / Infinity spelled out.

    Currency signs, thousands or decimal commas, words and ``''`` give null.
    """
    special = (
        F.when(F.lower(col).contains("nan"), F.lit(float("nan")))
        .when(col.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return F.when(col.rlike(FLOAT_TEXT), col.try_cast("double")).when(
        col.rlike(SPECIAL_FLOAT_TEXT), special
    )


def exact_sum(col: Column) -> Column:
    """Sum of doubles that are amounts of two decimal places, exact whatever the order of addition.

    NaN, infinities and amounts beyond 26 digits are added as doubles; null when every value is.
    """
    exact = col.try_cast("decimal(28,2)")
    rest = F.sum(F.when(exact.isNull(), col))
    return F.when(rest.isNull(), F.sum(exact).cast("double")).otherwise(rest + F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)))


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round half up to ``scale`` decimal places; NaN and infinities pass through."""
    return F.round(col, scale)
