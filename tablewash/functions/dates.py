"""Parsing of order dates written in mixed forms.

A date is accepted in one of six forms, tried in priority order; the first
whose shape matches the whole text and that names a real Gregorian date in
years 0001-9999 wins. Day always comes before month in the numeric forms, so
``03/04/2024`` is 3 April and ``01/15/2024`` is rejected. Month names are
English, three-letter or full, in any case; in the name forms any run of
whitespace separates the parts, and whitespace around the text is ignored.

The six forms have disjoint shapes (apart from a three-letter full name such
as ``May``, which both name forms accept and the earlier one claims), so
trying them in order equals matching the one shape that fits. The parse is
therefore a single pattern rewrite of every accepted shape into
``year-month-day`` text, followed by one strict date parse of that text. Each
step reads the previous one once, so the expression stays small and the
pattern runs once per value even inside filters, where Spark does not share
common subexpressions. The strict parse needs the session's time parser
policy to be ``CORRECTED`` (the default) or ``EXCEPTION``; building the
expression in a session set to ``LEGACY`` raises an error rather than
silently rejecting every date.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters that count as whitespace around a date and between the parts of
# the month-name forms: ASCII whitespace, the file, group, record and unit
# separators, next line, and the Unicode space separators.
WHITESPACE = (
    r"[\s\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Three-letter English month names, as the short name forms accept them.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# What follows the first three letters in the full names.
_MONTH_ENDINGS = ("uary", "ruary", "ch", "il", "", "e", "y", "ust", "tember", "ober", "ember", "ember")
_MONTH_NAME = "(?i:" + "|".join(f"{a}(?:{b})?" if b else a for a, b in zip(MONTH_ABBREVIATIONS, _MONTH_ENDINGS)) + ")"

# The accepted forms, in priority order, named by their Spark pattern letters.
DATE_FORMS = ("yyyy-M-d", "d/M/yyyy", "yyyy/M/d", "MMM d yyyy", "MMMM d yyyy", "d-M-yyyy")

_YEAR = r"((?!0000)[0-9]{4})"

# One pattern for all shapes, optionally surrounded by whitespace: year first
# (groups 1-4), day first (groups 5-8) and month name (groups 9-11). The last
# branch matches any other text, so the rewrite below always applies.
_SHAPES = (
    r"^(?:" + WHITESPACE + r"*(?:"
    + _YEAR + r"([-/])([0-9]{1,2})\2([0-9]{1,2})"
    + r"|([0-9]{1,2})([-/])([0-9]{1,2})\6" + _YEAR
    + r"|(" + _MONTH_NAME + r")" + WHITESPACE + r"+([0-9]{1,2})" + WHITESPACE + r"+" + _YEAR
    + r")" + WHITESPACE + r"*|[\s\S]*)\z"
)

# The first form, which a plain cast reads far faster than a pattern and a parser.
_YEAR_FIRST = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Matched text becomes year-month-day, the month as digits or as its name;
# text of no accepted shape becomes "--", which no date parse accepts.
_YEAR_MONTH_DAY = "$1$8$11-$3$7$9-$4$5$10"

# Strict parse of that text: month as full name, short name or number.
_PARSE_PATTERN = "yyyy-[MMMM][MMM][M]-d"

# Rewrite naming the parts that tell the forms apart: separator, year-first
# year, month name.
_FORM_PARTS = "$2$6|$1|$9"


def _check_parser_policy() -> None:
    session = SparkSession.getActiveSession()
    if session is None:
        return
    policy = (session.conf.get("spark.sql.legacy.timeParserPolicy", "CORRECTED") or "").upper()
    if policy == "LEGACY":
        raise ValueError(
            "order dates need spark.sql.legacy.timeParserPolicy CORRECTED or EXCEPTION; "
            "the LEGACY parser does not support the optional sections of the month pattern"
        )


def to_date_value(col: Column) -> Column:
    """The date that text in an accepted form names, as a ``DateType`` value, else null."""
    _check_parser_policy()
    other = F.try_to_date(F.regexp_replace(col, _SHAPES, _YEAR_MONTH_DAY), _PARSE_PATTERN)
    return F.when(col.rlike(_YEAR_FIRST), col.try_cast("date")).otherwise(other)


def normalize_date(col: Column) -> Column:
    """``yyyy-MM-dd`` text of a date in any accepted form, else null."""
    return to_date_value(col).cast("string")


def date_form_class(col: Column) -> Column:
    """Name of the first form that parses ``col``; 'unparsed' for other text, 'null' for null."""
    parts = F.split(F.regexp_replace(col, _SHAPES, _FORM_PARTS), r"\|", -1)
    separator, year_first, name = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    ymd_dash, dmy_slash, ymd_slash, short_name, full_name, dmy_dash = DATE_FORMS
    form = (
        F.when(F.lower(name).isin(*MONTH_ABBREVIATIONS), F.lit(short_name))
        .when(name != F.lit(""), F.lit(full_name))
        .when((year_first != F.lit("")) & (separator == "-"), F.lit(ymd_dash))
        .when(year_first != F.lit(""), F.lit(ymd_slash))
        .when(separator == "/", F.lit(dmy_slash))
        .otherwise(F.lit(dmy_dash))
    )
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(to_date_value(col).isNull(), F.lit("unparsed"))
        .otherwise(form)
    )
