"""Column expressions on hand-picked edge cases."""

import math

from pyspark.sql import functions as F

from tablewash.functions.dates import date_form_class, normalize_date
from tablewash.functions.numbers import to_double_plain, to_int_truncating
from tablewash.functions.rules import EMAIL_PATTERN, matches_whole
from tablewash.functions.text import null_if_token, strip_spaces, title_case


def _map(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return dict(df.select("v", expr(F.col("v")).alias("r")).collect())


def test_dates_accepted(spark):
    values = ["2021-3-5", "5/3/2021", "2021/03/05", "mar 5 2021", "MARCH 5 2021", "05-03-2021",
              "mar  5   2021", " 2021-03-05\t", "May 5 2021"]
    got = _map(spark, values, normalize_date)
    assert all(got[v] == ("2021-05-05" if v.startswith("May") else "2021-03-05") for v in values)


def test_dates_rejected(spark):
    values = ["03/25/2021", "2021-02-30", "05/03/21", "Sept 5 2021", "2021-03-05 10:00", "0000-01-01", "", "NULL",
              "2021-03/05", "2023-02-29", "MayMay 5 2024", "MarchMar 5 2024", "Marc 5 2024"]
    got = _map(spark, values + [None], normalize_date)
    assert all(got[v] is None for v in values) and got[None] is None


def test_day_precedes_month_and_leap_years(spark):
    got = _map(spark, ["03/04/2024", "29/2/2024", "29-2-2100", "29-2-2000"], normalize_date)
    assert got == {"03/04/2024": "2024-04-03", "29/2/2024": "2024-02-29", "29-2-2100": None, "29-2-2000": "2000-02-29"}


def test_date_forms(spark):
    got = _map(spark, ["2024-1-2", "May 5 2024", "June 5 2024", "1-2-2024", "junk", None], date_form_class)
    assert got == {"2024-1-2": "yyyy-M-d", "May 5 2024": "MMM d yyyy", "June 5 2024": "MMMM d yyyy",
                   "1-2-2024": "d-M-yyyy", "junk": "unparsed", None: "null"}


def test_quantity_cast(spark):
    got = _map(spark, ["+3", "2.7", ".5", "-0.5", "3.0", "1e2", "1,000", "1 000", "two", "", "2147483648", "-2147483648"],
               to_int_truncating)
    assert got == {"+3": 3, "2.7": 2, ".5": 0, "-0.5": 0, "3.0": 3, "1e2": None, "1,000": None, "1 000": None,
                   "two": None, "": None, "2147483648": None, "-2147483648": -2147483648}


def test_price_cast(spark):
    got = _map(spark, ["0.01", "1e3", "NaN", "-inf", "Infinity", "$5", "1,299.00", "19,99", "free", ""], to_double_plain)
    assert got["0.01"] == 0.01 and got["1e3"] == 1000.0 and math.isnan(got["NaN"])
    assert got["-inf"] == float("-inf") and got["Infinity"] == float("inf")
    assert all(got[v] is None for v in ["$5", "1,299.00", "19,99", "free", ""])


def test_trim_keeps_tabs_and_tokens(spark):
    got = _map(spark, ["\ta ", "  ", " Null ", "N/A", "NULLS"], lambda c: null_if_token(strip_spaces(c)))
    assert got == {"\ta ": "\ta", "  ": "", " Null ": None, "N/A": "N/A", "NULLS": "NULLS"}


def test_title_case_by_space_only(spark):
    got = _map(spark, ["UAE", "o'neil mc-coy", "ab\tcd ef"], title_case)
    assert got == {"UAE": "Uae", "o'neil mc-coy": "O'neil Mc-coy", "ab\tcd ef": "Ab\tcd Ef"}


def test_email_pattern(spark):
    values = ["a.b+c@x.co", "", "a@", "a@b", "a@b.c", "a b@x.com", "ä@x.com", "a@x.com\n"]
    got = _map(spark, values, lambda c: matches_whole(c, EMAIL_PATTERN))
    assert got == {"a.b+c@x.co": True, "": False, "a@": False, "a@b": False, "a@b.c": False,
                   "a b@x.com": False, "ä@x.com": False, "a@x.com\n": False}


def test_legacy_parser_policy_is_refused(spark):
    import pytest

    previous = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        with pytest.raises(ValueError):
            normalize_date(F.col("d"))
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", previous)
    assert _map(spark, ["2024-1-2"], normalize_date) == {"2024-1-2": "2024-01-02"}


def test_numbers_end_where_the_text_ends(spark):
    assert _map(spark, ["5\n", "5"], to_int_truncating) == {"5\n": None, "5": 5}
    assert _map(spark, ["5\n", "NaN\n", "5"], to_double_plain) == {"5\n": None, "NaN\n": None, "5": 5.0}
