"""Whole orders and customers, put together from the lines of the clean order table.

Lines that are equal in everything but ``cleaned_at`` are one line, sent twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.numbers import exact_sum, round_half_up
from tablewash.operators.components import components
from tablewash.workspace import new_run_dir

HEADER_COLUMNS = ("customer_name", "email", "order_date", "country", "status")
LINE_COLUMNS = ("product", "quantity", "unit_price", "order_total")


def distinct_lines(clean: DataFrame) -> DataFrame:
    """The clean rows without their run stamp, equal ones once."""
    return clean.drop("cleaned_at").distinct()


def most_common(c: str) -> Column:
    """The non-null value that most rows of a group hold, ties to the smallest."""
    return F.mode(c, True)


def assemble_orders(clean: DataFrame) -> DataFrame:
    """One row per order: its lines, their total, and what most lines say of buyer, date and status.

    ``conflicts`` names the columns in which the order's lines contradict each other. An order's
    lines are held together in one row, so its size is bounded by the longest order.
    """
    conflicts = F.array(*[F.when(F.min(c) != F.max(c), F.lit(c)) for c in HEADER_COLUMNS])
    orders = distinct_lines(clean).groupBy("order_id").agg(
        *[most_common(c).alias(c) for c in HEADER_COLUMNS],
        F.sort_array(F.collect_list(F.struct(*LINE_COLUMNS))).alias("lines"),
        F.count("*").alias("line_count"),
        round_half_up(exact_sum(F.col("order_total"))).alias("order_total"),
        F.array_compact(conflicts).alias("conflicts"),
    )
    return orders.select(
        "order_id", "customer_name", "email", "order_date", "country", "status", "lines", "line_count", "order_total", "conflicts"
    )


def customer_master(clean: DataFrame) -> DataFrame:
    """One row per customer: the orders that shared order numbers and e-mail addresses tie together.

    Names tie nothing together, so an order without an address is a customer of its own. Each
    order goes to its smallest address; only orders with several addresses link these, so the
    graph holds no orders. The columns needed here are stored once below the shared folder,
    for the links and for the figures.
    """
    spark = clean.sparkSession
    by_address = Window.partitionBy("order_id").orderBy(F.asc_nulls_last("email"))
    lines = distinct_lines(clean).select(
        "order_id", "customer_name", "email", "country", "order_date", "order_total",
        F.first("email").over(by_address).alias("address"),
        (F.row_number().over(by_address) == 1).cast("int").alias("orders"),
    )
    location = new_run_dir(spark, "customer-lines")
    lines.write.parquet(location)
    stored = spark.read.schema(lines.schema).parquet(location)
    tied = components(stored.where("email != address").select("address", "email"))
    # Marks keep order numbers and addresses apart.
    owner = F.coalesce(F.concat(F.lit("1"), "address"), F.concat(F.lit("0"), "order_id"))
    owned = stored.withColumn("owner", owner).join(
        tied.select(F.concat(F.lit("1"), "node").alias("owner"), F.concat(F.lit("1"), "component").alias("first")), "owner", "left"
    )
    return owned.groupBy(F.coalesce("first", "owner").alias("owner")).agg(
        F.min("order_id").alias("customer_id"),
        most_common("customer_name").alias("customer_name"),
        most_common("country").alias("country"),
        F.sort_array(F.collect_set("email")).alias("emails"),
        F.sum("orders").alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        round_half_up(exact_sum(F.col("order_total"))).alias("revenue"),
    ).drop("owner")
