"""Row-wise normalisation steps: DataFrame in, DataFrame out, no shuffle.

Each step rewrites its columns in a single projection (``withColumns``), so a
chain of steps collapses into one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.functions.dates import normalize_date
from tablewash.functions.numbers import round_half_up, to_double_plain, to_int_truncating
from tablewash.functions.text import NULL_TOKENS, null_if_token, strip_spaces
from tablewash.functions.text import lower_case as lower_case_col
from tablewash.functions.text import title_case as title_case_col
from tablewash.spec import PIPELINE_VERSION


def _string_columns(df: DataFrame, cols: Iterable[str] | None) -> list[str]:
    if cols is not None:
        return list(cols)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def trim_strings(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Strip leading and trailing U+0020 spaces from ``cols`` (default: every text column)."""
    return df.withColumns({c: strip_spaces(F.col(c)) for c in _string_columns(df, cols)})


def nullify_literals(
    df: DataFrame, tokens: Sequence[str] = NULL_TOKENS, cols: Iterable[str] | None = None
) -> DataFrame:
    """Replace whole values equal to a token (any case), e.g. ``NULL``, with null."""
    return df.withColumns({c: null_if_token(F.col(c), tokens) for c in _string_columns(df, cols)})


def title_case(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Title-case ``cols`` word by word, only spaces separating words."""
    return df.withColumns({c: title_case_col(F.col(c)) for c in cols})


def lower_case(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Lower-case ``cols``."""
    return df.withColumns({c: lower_case_col(F.col(c)) for c in cols})


def normalize_dates(df: DataFrame, col: str) -> DataFrame:
    """Rewrite ``col`` as ``yyyy-MM-dd`` text, or null when no accepted form fits."""
    return df.withColumn(col, normalize_date(F.col(col)))


def cast_integer(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast decimal text to int, dropping any fraction; other text gives null."""
    return df.withColumns({c: to_int_truncating(F.col(c)) for c in cols})


def cast_double(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast plain numeric text (or NaN / Infinity) to double; other text gives null."""
    return df.withColumns({c: to_double_plain(F.col(c)) for c in cols})


def derive_total(
    df: DataFrame,
    qty: str = "quantity",
    price: str = "unit_price",
    out: str = "order_total",
    scale: int = 2,
) -> DataFrame:
    """Add ``out`` = ``qty * price`` rounded half up to ``scale`` places, per row."""
    return df.withColumn(out, round_half_up(F.col(qty) * F.col(price), scale))


def run_timestamp(run_time: datetime | None = None) -> str:
    """The run's UTC start time as ``yyyy-MM-dd HH:mm:ss``, read once on the driver."""
    moment = run_time or datetime.now(timezone.utc)
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc)
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def add_audit_columns(
    df: DataFrame, version: str = PIPELINE_VERSION, run_time: datetime | None = None
) -> DataFrame:
    """Add ``cleaned_at`` (one run time for every row) and ``pipeline_version``."""
    return df.withColumns(
        {"cleaned_at": F.lit(run_timestamp(run_time)), "pipeline_version": F.lit(version)}
    )


def drop_exact_duplicates(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``cols`` (default: all columns); nulls compare equal.

    Values are compared exactly, before any cleaning, so rows that differ only
    in padding or case all stay. A hash aggregate on the columns, partially
    aggregated in every task before its shuffle; the key is the whole row, so
    a frequent customer or product does not make a hot partition.
    """
    keep = list(cols) if cols is not None else df.columns
    return df.select(*keep).distinct()
