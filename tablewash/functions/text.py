"""Text normalisation expressions.

All of them are native Spark expressions, so they stay inside whole-stage code
generation and never call into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that, compared in upper case after trimming, stands for a missing value.
NULL_TOKENS = ("NULL",)


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(col)


def null_if_token(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Turn a whole value equal to one of ``tokens`` (any case) into null."""
    upper_tokens = [t.upper() for t in tokens]
    # Upper case never has fewer characters, so longer values need no look.
    short = F.length(col) <= max(map(len, upper_tokens), default=0)
    return F.when(short & F.upper(col).isin(upper_tokens), F.lit(None)).otherwise(col)


# Between the values of a packed text, and before a digit that stands for either sign within a value.
_SEPARATOR, _ESCAPE = "\x1f", "\x1e"


def packed(columns: Iterable[str]) -> Column:
    """Several text columns as one text, which is equal only for equal values; ``unpacked`` gives them back.

    A row of one text takes less room in a shuffle than a row of many short ones.
    """
    escaped = lambda c: F.replace(F.replace(c, F.lit(_ESCAPE), F.lit(f"{_ESCAPE}0")), F.lit(_SEPARATOR), F.lit(f"{_ESCAPE}1"))
    return F.concat_ws(_SEPARATOR, *[F.coalesce(escaped(F.col(c)), F.lit(_ESCAPE)) for c in columns])


def unpacked(values: Column, place: int) -> Column:
    """The value at ``place`` (from 0) of a packed text that was split by ``packed_values``."""
    value = values.getItem(place)
    plain = F.replace(F.replace(value, F.lit(f"{_ESCAPE}1"), F.lit(_SEPARATOR)), F.lit(f"{_ESCAPE}0"), F.lit(_ESCAPE))
    return F.when(value != _ESCAPE, plain)


def packed_values(text: Column) -> Column:
    """The still escaped values of a packed text, for ``unpacked``."""
    return F.split(text, _SEPARATOR)


def title_case(col: Column) -> Column:
    """Title-case word by word, where only U+0020 separates words.

    The first character and every character after a space take their title
    case, all others their lower case: ``USA`` gives ``Usa`` and
    ``o'neil mc-coy`` gives ``O'neil Mc-coy``.
    """
    return F.initcap(col)


def lower_case(col: Column) -> Column:
    """Lower case by Unicode rules."""
    return F.lower(col)


def is_missing(col: Column) -> Column:
    """True for null or the empty string."""
    return col.isNull() | (col == F.lit(""))
