"""The orders cleansing preset.

Stages, in the order that defines the result:

1. rows equal in all data columns (the ten usual ones and any others) collapse to one (before any cleaning, so
   rows that differ only in padding or case both survive);
2. every value loses surrounding spaces, then the text ``NULL`` (any case)
   becomes null;
3. ``customer_name`` and ``country`` are title-cased, ``email`` and ``status``
   lower-cased;
4. ``order_date`` becomes ``yyyy-MM-dd`` text or null;
5. rows missing a mandatory field are dropped;
6. rows with a malformed e-mail are dropped (a missing e-mail is kept);
7. quantity and unit price are cast, and rows outside 1..10000 or not above 0
   are dropped;
8. ``order_total``, ``cleaned_at`` and ``pipeline_version`` are added.

Only stage 1 shuffles (a hash aggregate on the ten columns, partially
aggregated in every task before the exchange). Everything after it is one
code-generated projection and filter, evaluated once per distinct row in the
parallel stage after the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.dates import normalize_date
from tablewash.functions.numbers import round_half_up, to_double_plain, to_int_truncating
from tablewash.functions.rules import Rule, first_failing_stage, order_rules
from tablewash.functions.text import lower_case, null_if_token, packed, packed_values, strip_spaces, title_case, unpacked
from tablewash.operators.normalize import drop_exact_duplicates, run_timestamp
from tablewash.plans.sizing import writers_needed
from tablewash.spec import CLEAN_COLUMNS, COPIES, DATA_COLUMNS, NORMALIZED, ORDER, PACKED, PIPELINE_VERSION, STAGE, STAGES, data_columns

NAME_COLUMNS = ("customer_name", "country")
CODE_COLUMNS = ("email", "status")
REQUIRED_COLUMNS = ("order_id", "customer_name", "product", "country")
DATE_COLUMN = "order_date"
QUANTITY_COLUMN = "quantity"
PRICE_COLUMN = "unit_price"
QUANTITY_MAX = 10000


def tidy_text(c: str) -> Column:
    """Stage 2 for one column: trim spaces, then turn NULL tokens into null."""
    return null_if_token(strip_spaces(F.col(c)))


def normalized_columns(
    columns: Iterable[str] = DATA_COLUMNS, typed: bool = True
) -> dict[str, Column]:
    """Stages 2-4 (and the stage 7 casts when ``typed``) as one expression per column."""
    out: dict[str, Column] = {}
    for c in columns:
        expr = tidy_text(c)
        if c in NAME_COLUMNS:
            expr = title_case(expr)
        elif c in CODE_COLUMNS:
            expr = lower_case(expr)
        elif c == DATE_COLUMN:
            expr = normalize_date(expr)
        elif typed and c == QUANTITY_COLUMN:
            expr = to_int_truncating(expr)
        elif typed and c == PRICE_COLUMN:
            expr = to_double_plain(expr)
        out[c] = expr
    return out


def normalize_orders(
    df: DataFrame,
    columns: Iterable[str] = DATA_COLUMNS,
    typed: bool = True,
    prefix: str = "",
) -> DataFrame:
    """Stages 2-4 (and the stage 7 casts when ``typed``) on the data columns.

    Results go to ``prefix + column``; with the default empty prefix they
    replace the raw values.
    """
    return df.withColumns(
        {prefix + c: e for c, e in normalized_columns(columns, typed).items()}
    )


def rules(prefix: str = "") -> list[Rule]:
    """The preset's validation rules over (optionally prefixed) normalised columns."""
    return order_rules(
        required=tuple(prefix + c for c in REQUIRED_COLUMNS),
        date_column=prefix + DATE_COLUMN,
        email_column=prefix + "email",
        quantity_column=prefix + QUANTITY_COLUMN,
        price_column=prefix + PRICE_COLUMN,
        quantity_max=QUANTITY_MAX,
    )


# Names of the preset's rules, in the order the rules are checked.
RULE_NAMES = (
    *(f"{c}_missing" for c in REQUIRED_COLUMNS),
    f"{DATE_COLUMN}_invalid",
    "email_invalid",
    f"{QUANTITY_COLUMN}_invalid",
    f"{PRICE_COLUMN}_invalid",
)

def with_normalized(df: DataFrame, typed: bool = True) -> DataFrame:
    """Add the normalised value of every data column as ``NORMALIZED`` and the column's name."""
    return normalize_orders(df, data_columns(df.columns), typed, prefix=NORMALIZED)


def drop_normalized(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(NORMALIZED)])


def stage_expression() -> Column:
    """First failing stage among 'mandatory', 'email', 'numeric' of a row
    carrying normalised columns; null when the row is clean."""
    return first_failing_stage(rules(NORMALIZED), STAGES[1:])


def with_stage(df: DataFrame, out: str = STAGE) -> DataFrame:
    """Add the first failing stage of each (already de-duplicated) raw row, keeping raw values."""
    return drop_normalized(with_normalized(df).withColumn(out, stage_expression()))


def with_rule_flags(df: DataFrame) -> DataFrame:
    """Add one boolean column per rule (true = broken), keeping raw values."""
    flags = {
        name: F.coalesce(r.broken, F.lit(False)) for name, r in zip(RULE_NAMES, rules(NORMALIZED), strict=True)
    }
    return drop_normalized(with_normalized(df).withColumns(flags))


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Stage 1: one row per distinct combination of the data columns (nulls equal)."""
    return drop_exact_duplicates(raw, DATA_COLUMNS)


def counted_rows(raw: DataFrame, *extra: Column) -> DataFrame:
    """Stage 1 keeping the group size as ``COPIES`` (plus any ``extra`` aggregates)."""
    return raw.groupBy(*data_columns(raw.columns)).agg(F.count(F.lit(1)).alias(COPIES), *extra)


def finish(
    df: DataFrame,
    run_time: datetime | None = None,
    version: str = PIPELINE_VERSION,
    cleaned_at: Column | None = None,
) -> DataFrame:
    """Stage 8 on normalised, validated rows; the result has the clean table's columns,
    and after ``notes`` any others that the rows have. Missing notes are null.

    ``cleaned_at`` defaults to the run time read once on the driver; a stream
    passes its batch time instead.
    """
    stamp = cleaned_at if cleaned_at is not None else F.lit(run_timestamp(run_time))
    return df.select(
        *[F.col(c) if c in df.columns or c != "notes" else F.lit(None).cast("string").alias(c) for c in CLEAN_COLUMNS[:9]],
        *[c for c in data_columns(df.columns) if c not in CLEAN_COLUMNS],
        round_half_up(F.col(QUANTITY_COLUMN) * F.col(PRICE_COLUMN), 2).alias("order_total"),
        stamp.alias("cleaned_at"),
        F.lit(version).alias("pipeline_version"),
        # An empty status is stored as null, as the partitioned table reads it back.
        F.when(F.col("status") != F.lit(""), F.col("status")).alias("status"),
    )


def passes_rules() -> Column:
    """True for a normalised row that breaks no rule."""
    passes = F.lit(True)
    for r in rules():
        passes = passes & ~F.coalesce(r.broken, F.lit(False))
    return passes


def computed_once(df: DataFrame) -> DataFrame:
    """The rows of ``df``, whose columns a later filter takes as they are.

    Spark moves a filter below the columns it reads and so computes these twice, once for the
    filter and once for the rows it keeps. It moves none below a generator, which in turn hides
    by which columns the rows are partitioned.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def grouped_for_write(raw: DataFrame) -> DataFrame:
    """``counted_rows`` in parts that can be written by status as they are.

    Rows are dealt out by ranges of their values, status first. So equal rows still meet,
    each part holds few statuses however common one is, and no second shuffle is needed
    before the write. Notes and unusual columns are left out of the ranges, whose bounds
    are sampled. The other values travel as one text, which takes a quarter less room.
    Large inputs are dealt out in more parts than the session asks for (``writers_needed``).
    """
    writers = writers_needed(raw)
    parts = (writers,) if writers else ()
    columns = data_columns(raw.columns)
    short = [c for c in columns if c in DATA_COLUMNS and c not in ("status", "notes")]
    if not short:
        return counted_rows(raw.select(*columns).repartitionByRange(*parts, *[F.col(c) for c in columns]))
    apart = [c for c in columns if c not in short]
    rows = raw.select(*[F.col(f"`{c}`") for c in apart], packed(short).alias(PACKED))
    dealt = rows.repartitionByRange(*parts, *[F.col(c) for c in ("status", PACKED) if c in rows.columns])
    groups = dealt.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).agg(F.count(F.lit(1)).alias(COPIES))
    values = groups.withColumn(PACKED, packed_values(F.col(PACKED)))
    return values.select(*[unpacked(F.col(PACKED), short.index(c)).alias(c) if c in short else F.col(f"`{c}`") for c in columns], COPIES)


def clean_rows(groups: DataFrame) -> DataFrame:
    """Stages 2-7 on de-duplicated raw rows (``counted_rows`` output): normalised,
    typed rows that pass every rule.

    The rules run once per distinct row in the parallel stage after the shuffle
    rather than once per raw row in the scan.
    """
    columns = data_columns(groups.columns)
    return computed_once(normalize_orders(groups.select(*columns), columns)).filter(passes_rules())


def clean_orders(raw: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """The whole preset on raw order rows (text columns, header names)."""
    return finish(clean_rows(counted_rows(raw)), run_time)


def clean_orders_for_write(raw: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """The rows of ``clean_orders`` in parts that can be written by status as they are."""
    return finish(clean_rows(grouped_for_write(raw)), run_time)


def clean_orders_by_order(raw: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """The rows of ``clean_orders``, all lines of an order in one partition.

    Equal rows have equal order numbers, so one shuffle by the cleaned number serves stage 1
    and everything that is later grouped by ``order_id``. Rows without a number, which
    stage 5 would drop, are dropped before it.
    """
    columns = data_columns(raw.columns)
    numbered = raw.select(*columns, tidy_text("order_id").alias(ORDER)).where(F.col(ORDER) != "").repartition(ORDER)
    groups = numbered.groupBy(ORDER, *columns).agg(F.count(F.lit(1)).alias(COPIES))
    typed = normalize_orders(groups, [c for c in columns if c != "order_id"]).withColumn("order_id", F.col(ORDER))
    return finish(typed.filter(passes_rules()), run_time)
