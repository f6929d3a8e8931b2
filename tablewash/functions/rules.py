"""Validation rules as named boolean columns.

A rule is defined once and drives the row filter, the quality funnel, the
per-rule violation counts and the streaming job alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewash.functions.text import is_missing

# Address shape every non-null e-mail must have, applied after lower-casing.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}$"

# Line terminators that Java's ``$`` would let stand after a match.
_LINE_ENDS = ("\n", "\r", "\u0085", "\u2028", "\u2029")


@dataclass(frozen=True)
class Rule:
    """A named check; ``broken`` is true for a row that violates it.

    ``stage`` is the cleansing stage that drops rows breaking the rule.
    """

    name: str
    stage: str
    broken: Column


def matches_whole(col: Column, pattern: str) -> Column:
    """``col`` matches ``pattern`` as a whole, with nothing after the final ``$``."""
    return col.rlike(pattern) & ~F.substring(col, -1, 1).isin(*_LINE_ENDS)


def missing_rule(name: str, column: str) -> Rule:
    return Rule(f"{name}_missing", "mandatory", is_missing(F.col(column)))


def order_rules(
    required: tuple[str, ...] = ("order_id", "customer_name", "product", "country"),
    date_column: str = "order_date",
    email_column: str = "email",
    email_pattern: str = EMAIL_PATTERN,
    quantity_column: str = "quantity",
    price_column: str = "unit_price",
    quantity_max: int = 10000,
) -> list[Rule]:
    """The order checks, on rows already trimmed, cased, date-parsed and cast."""
    qty = F.col(quantity_column)
    price = F.col(price_column)
    email = F.col(email_column)
    rules = [missing_rule(c, c) for c in required]
    rules.append(Rule(f"{date_column}_invalid", "mandatory", F.col(date_column).isNull()))
    rules.append(
        Rule(
            f"{email_column}_invalid",
            "email",
            email.isNotNull() & ~matches_whole(email, email_pattern),
        )
    )
    rules.append(
        Rule(
            f"{quantity_column}_invalid",
            "numeric",
            ~F.coalesce((qty >= 1) & (qty <= quantity_max), F.lit(False)),
        )
    )
    # NaN and +Infinity compare greater than zero and pass.
    rules.append(
        Rule(f"{price_column}_invalid", "numeric", ~F.coalesce(price > 0, F.lit(False)))
    )
    return rules


def first_failing_stage(rules: list[Rule], stages: tuple[str, ...]) -> Column:
    """Name of the first stage whose rules a row breaks, or null if it passes all."""
    expr = None
    for stage in stages:
        broken = [r.broken for r in rules if r.stage == stage]
        if not broken:
            continue
        any_broken = broken[0]
        for b in broken[1:]:
            any_broken = any_broken | b
        expr = F.when(any_broken, F.lit(stage)) if expr is None else expr.when(any_broken, F.lit(stage))
    return expr if expr is not None else F.lit(None).cast("string")
