"""Reports over the clean order table.

Each is one aggregation with partial (map-side) aggregation before its
shuffle; the grouping keys are low-cardinality, so the shuffle carries one
row per key per task however large the table is.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.numbers import exact_sum, round_half_up


def count_rows(df: DataFrame, name: str = "total_clean_orders") -> DataFrame:
    """One row with the number of rows, identical rows each counted."""
    return df.agg(F.count(F.lit(1)).alias(name))


def revenue_by_status(df: DataFrame, status: str = "status", total: str = "order_total") -> DataFrame:
    """Per status (null is its own group): row count and revenue, most revenue first.

    Revenue is the sum of the per-row totals, rounded half up to 2 places once
    the sum is complete; a NaN total makes it NaN, an infinite one infinite.
    Descending order puts NaN first.
    """
    return (
        df.groupBy(status)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_half_up(exact_sum(F.col(total)), 2).alias("revenue"),
        )
        .orderBy(F.desc("revenue"), F.desc("orders"), F.asc_nulls_first(status))
    )


def orders_by_country(df: DataFrame, country: str = "country") -> DataFrame:
    """Rows per country, most first (ties by country, for a stable order)."""
    return (
        df.groupBy(country)
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc(country))
    )


def top_countries(df: DataFrame, k: int = 10, country: str = "country") -> DataFrame:
    """The ``k`` countries with the most rows; ties at the cut go to the first in code-point order."""
    return orders_by_country(df, country).limit(k)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows, the first ``n`` by ``order_by`` when given (a top-k, not a full sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def show_untruncated(df: DataFrame, n: int = 5) -> str:
    """Text of ``df.show(n, truncate=False)``, for a log."""
    return df._jdf.showString(n, 0, False)


def repeated_keys(df: DataFrame, key: str = "order_id", value: str = "product") -> DataFrame:
    """Keys on two or more rows, with their row count and distinct ``value`` count."""
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(value).alias("distinct_products"),
        )
        .filter(F.col("row_count") > 1)
    )


def saved_report_rows(df: DataFrame, k: int = 10) -> DataFrame:
    """The three standard reports as one table (report, group_value, orders, revenue)."""
    total = count_rows(df, "orders").select(
        F.lit("total_clean_orders").alias("report"),
        F.lit(None).cast("string").alias("group_value"),
        "orders",
        F.lit(None).cast("double").alias("revenue"),
    )
    by_status = revenue_by_status(df).select(
        F.lit("revenue_by_status").alias("report"),
        F.col("status").alias("group_value"),
        "orders",
        "revenue",
    )
    top = top_countries(df, k).select(
        F.lit("top_countries").alias("report"),
        F.col("country").alias("group_value"),
        "orders",
        F.lit(None).cast("double").alias("revenue"),
    )
    order = F.when(F.col("report") == "total_clean_orders", 0).when(F.col("report") == "revenue_by_status", 1).otherwise(2)
    return (
        total.unionByName(by_status)
        .unionByName(top)
        .orderBy(order, F.desc_nulls_last("revenue"), F.desc("orders"), F.asc_nulls_first("group_value"))
    )


def top_customers(df: DataFrame, k: int = 10, customer: str = "customer_name", total: str = "order_total") -> DataFrame:
    """The ``k`` customers with the most rows, with their revenue and share of all rows.

    The top ``k`` is a bounded top-k; the share divides by the overall row
    count, attached through a union with the one-row total, so no step holds
    more than ``k + 1`` rows beyond the aggregation itself.
    """
    per_customer = df.groupBy(customer).agg(
        F.count(F.lit(1)).alias("orders"), round_half_up(exact_sum(F.col(total)), 2).alias("revenue")
    )
    top = per_customer.orderBy(F.desc("orders"), F.asc(customer)).limit(k).withColumn("_total", F.lit(None).cast("bigint"))
    overall = df.agg(F.count(F.lit(1)).alias("_total")).select(
        F.lit(None).cast("string").alias(customer),
        F.lit(None).cast("bigint").alias("orders"),
        F.lit(None).cast("double").alias("revenue"),
        "_total",
    )
    both = top.unionByName(overall)
    everything = Window.partitionBy()
    return (
        both.withColumn("_all", F.max("_total").over(everything))
        .filter(F.col("_total").isNull())
        .select(customer, "orders", "revenue", F.round(F.col("orders") / F.col("_all"), 6).alias("order_share"))
    )


def sales_cube(df: DataFrame) -> DataFrame:
    """Orders, lines, units and revenue by month, country and status, with every subtotal.

    ``level`` names the columns a row is broken down by ('total' for none); the others are null.
    The distinct orders are counted apart: each order lists the groups it lies in, so that it is
    shuffled once and not once per level.
    """
    dims = ("month", "country", "status")
    sales = df.withColumn("month", F.substring("order_date", 1, 7))
    kept = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in dims])
    measures = sales.cube(*dims).agg(
        F.when(kept == "", "total").otherwise(kept).alias("level"),
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        round_half_up(exact_sum(F.col("order_total")), 2).alias("revenue"),
    )

    def groups(keep: tuple[str, ...]):
        columns = [F.col(f"place.{c}") if c in keep else F.lit(None).cast("string") for c in dims]
        return F.struct(F.lit(",".join(keep) or "total").alias("level"), *[v.alias(c) for v, c in zip(columns, dims, strict=True)])

    levels = F.array(*[groups(keep) for n in range(len(dims) + 1) for keep in combinations(dims, n)])
    places = sales.select("order_id", F.struct(*dims).alias("place")).distinct()
    listed = places.groupBy("order_id").agg(F.array_distinct(F.flatten(F.collect_list(levels))).alias("groups"))
    orders = listed.select(F.inline("groups")).groupBy("level", *dims).agg(F.count("*").alias("orders"))
    same = [measures[c].eqNullSafe(orders[c]) for c in ("level", *dims)]
    return measures.join(orders, same).select(
        *[measures[c] for c in ("level", *dims)], "orders", "lines", "units", "revenue"
    )
