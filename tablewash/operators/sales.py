"""What the clean orders tell about sales: products bought together, past months as they were known, and coming demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.functions.numbers import round_half_up
from tablewash.plans.orders import counted_rows, stage_expression, with_normalized
from tablewash.spec import ARRIVED, NORMALIZED, SOURCE_COLUMN, STAGE
from tablewash.workspace import shared_root


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Pairs of products that share an order, how many orders hold both, each and any, and their lift.

    Above a lift of 1 the two meet more often than by chance. Order numbers and products are compared
    exactly, and several lines of one product in an order count once.
    """
    shared_root(clean.sparkSession)
    baskets = clean.select("order_id", "product").distinct().checkpoint()
    n = baskets.agg(F.count_distinct("order_id")).first()[0]
    each = baskets.groupBy("product").agg(F.count("*").alias("orders"))
    other = baskets.select("order_id", F.col("product").alias("product_b"))
    pairs = baskets.withColumnRenamed("product", "product_a").join(other, "order_id").where("product_a < product_b")
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in ("a", "b"):
        together = together.join(each.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = (F.col("orders_together") * n).cast("double") / (F.col("orders_a") * F.col("orders_b")).cast("double")
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def _month(time: Column) -> Column:
    return F.trunc(F.to_utc_timestamp(time, F.current_timezone()), "month")


def reported_revenue(raw: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Each order month's lines and revenue as they were known at the end of every later month.

    A clean row is known from the month (UTC) in which the first file that holds it arrived; rows of
    files without an arrival, from the last month in which any other became known. ``first_seen`` has
    ``object_key`` and ``first_event_time``. The rows are added up by order month and month of arrival
    first, so everything after that handles a few rows per month.
    """
    arrivals = first_seen.select(F.col("object_key").alias(SOURCE_COLUMN), F.col("first_event_time").alias(ARRIVED))
    groups = counted_rows(raw.join(arrivals, SOURCE_COLUMN, "left"), F.min(ARRIVED).alias(ARRIVED))
    clean = with_normalized(groups).withColumn(STAGE, stage_expression()).where(F.col(STAGE).isNull())
    total = round_half_up(F.col(NORMALIZED + "quantity") * F.col(NORMALIZED + "unit_price"))
    exact = total.try_cast("decimal(28,2)")
    cells = clean.groupBy(F.substring(NORMALIZED + "order_date", 1, 7).alias("order_month"), _month(F.col(ARRIVED)).alias("known")).agg(
        F.count("*").alias("lines"), F.sum(exact).alias("exact"), F.sum(F.when(exact.isNull(), total)).alias("rest")
    )
    last = F.max("known").over(Window.partitionBy())
    cells = cells.withColumn("last", last).withColumn("known", F.coalesce("known", "last"))
    reports = cells.groupBy("order_month").agg(F.min("known").alias("first"), F.max("last").alias("last")).select(
        "order_month", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("report")
    )
    months = cells.groupBy("order_month", F.col("known").alias("report")).agg(*[F.sum(c).alias(c) for c in ("lines", "exact", "rest")])
    so_far = Window.partitionBy("order_month").orderBy("report")
    lines, exact, rest = (F.sum(c).over(so_far) for c in ("lines", "exact", "rest"))
    revenue = round_half_up(F.coalesce(exact.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0)))
    return reports.join(months, ["order_month", "report"], "left").select(
        "order_month", F.date_format("report", "yyyy-MM").alias("report_month"), lines.alias("lines"), revenue.alias("revenue")
    )


def forecast_demand(clean: DataFrame, weeks: int = 4, half_life: float = 8) -> DataFrame:
    """Units of each product that are expected to be ordered in each of the coming ``weeks``.

    The expectation is the mean of the product's past weeks, from its first order on and weeks without
    an order included, where a week counts half as much as one ``half_life`` weeks later. ``spread`` is the
    standard deviation around it, to plan safety stock. The week of the latest order is not over yet: it
    is no past week, and the first coming one follows it. Products first ordered in it have no forecast.
    Weeks start on Monday.
    """
    keep = 0.5 ** (1 / half_life)
    week = F.trunc(F.to_date("order_date"), "week")
    units = clean.groupBy("product", week.alias("week")).agg(F.sum("quantity").alias("units"))
    now = clean.agg(F.max(week)).first()[0]
    age = F.floor(F.datediff(F.lit(now), F.col("week")) / 7) - 1  # 0 is the last whole week
    weight = F.pow(F.lit(keep), age)
    sums = units.where(F.col("week") < F.lit(now)).groupBy("product").agg(
        F.sum(F.col("units") * weight).alias("first"), F.sum(F.col("units") * F.col("units") * weight).alias("second"), F.max(age).alias("oldest")
    )
    weights = (1 - F.pow(F.lit(keep), F.col("oldest") + 1)) / (1 - keep)  # of all weeks, also of those without an order
    mean = F.col("first") / weights
    coming = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("ahead")
    return sums.select("product", mean.alias("units"), F.sqrt(F.greatest(F.col("second") / weights - mean * mean, F.lit(0.0))).alias("spread"), coming).select(
        "product", F.date_add(F.lit(now), F.col("ahead") * 7).alias("week"), F.round("units", 2).alias("units"), F.round("spread", 2).alias("spread")
    )
