"""Row filters. Catalyst pushes them as far down the plan as their inputs allow."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.functions.rules import matches_whole
from tablewash.functions.text import is_missing


def require_fields(
    df: DataFrame, cols: Iterable[str], not_null: Iterable[str] = ()
) -> DataFrame:
    """Keep rows where every ``cols`` value is neither null nor '' and every ``not_null`` value is set."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(F.col(c))
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def validate_pattern(df: DataFrame, col: str, regex: str, allow_null: bool = True) -> DataFrame:
    """Keep rows whose ``col`` matches ``regex`` as a whole (or is null, if allowed)."""
    ok = matches_whole(F.col(col), regex)
    if allow_null:
        ok = F.col(col).isNull() | ok
    return df.filter(F.coalesce(ok, F.lit(False)))


def validate_range(
    df: DataFrame, col: str, gt: float | None = None, le: float | None = None, ge: float | None = None
) -> DataFrame:
    """Keep rows whose ``col`` is not null and within the given bounds."""
    c = F.col(col)
    cond = c.isNotNull()
    if gt is not None:
        cond = cond & (c > gt)
    if ge is not None:
        cond = cond & (c >= ge)
    if le is not None:
        cond = cond & (c <= le)
    return df.filter(F.coalesce(cond, F.lit(False)))


def validate_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is not null and above zero (NaN and +Infinity pass)."""
    return validate_range(df, col, gt=0)


def lookup(df: DataFrame, col: str, value: str) -> DataFrame:
    """All rows whose ``col`` equals ``value`` exactly (case-sensitive)."""
    return df.filter(F.col(col) == F.lit(value))
