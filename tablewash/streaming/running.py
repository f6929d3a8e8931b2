"""Running aggregates over the stream of cleaned arrivals.

Each is a streaming aggregation whose totals live in the query's checkpointed
state, so a restart neither loses nor double-counts a file. The result is read
from that state after each run; nothing else keeps the totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.functions.numbers import round_half_up
from tablewash.operators.quality import funnel_rows
from tablewash.plans.orders import normalize_orders, stage_expression
from tablewash.spec import NORMALIZED
from tablewash.streaming.clean_on_arrival import CSV_GLOB, ROW_KEY, distinct_clean_arrivals, on_arrival, row_key, valid_arrivals
from tablewash.workspace import path_exists


def _totals(
    spark: SparkSession,
    src: str,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
    schema: str,
    path_glob: str,
) -> DataFrame:
    """Catch up with the arrivals; then the state's keys and totals in the columns of ``schema``, none if no file has arrived yet."""
    on_arrival(spark, src, checkpoint, prepare, lambda rows: aggregate(rows).writeStream.format("noop").outputMode("update"), path_glob=path_glob)
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, f"{checkpoint}/rows/state"):
        return empty
    state = spark.read.format("statestore").option("operatorId", 0).load(f"{checkpoint}/rows")
    # Two sums have the same name in the state, so the totals get names by their place.
    places = T.StructType([T.StructField(f"total{i}", f.dataType) for i, f in enumerate(state.schema["value"].dataType)])
    return state.withColumn("value", F.col("value").cast(places)).select("key.*", "value.*").toDF(*empty.columns)


def running_revenue_by_status(spark: SparkSession, src: str, checkpoint: str, path_glob: str = CSV_GLOB) -> DataFrame:
    """Orders and unrounded revenue per status, kept in state; rounded only when read."""
    # Amounts add up exactly as decimals; those that aren't decimals (NaN, infinite, huge) as doubles.
    exact = F.col("order_total").try_cast("decimal(28,2)")
    rest = F.when(exact.isNull(), F.col("order_total"))
    sums = F.sum(F.coalesce(exact, F.lit(0).cast("decimal(28,2)"))), F.sum(F.coalesce(rest, F.lit(0.0)))
    needed = "status", "order_total"
    totals = lambda rows: distinct_clean_arrivals(rows, *needed).groupBy("status").agg(F.count(F.lit(1)), *sums)
    schema = "status string, orders long, exact decimal(38,2), exact_empty boolean, rest double"
    result = _totals(spark, src, checkpoint, lambda raw: valid_arrivals(raw, *needed), totals, schema, path_glob)
    return result.select("status", "orders", round_half_up(F.col("exact").cast("double") + F.col("rest"), 2).alias("revenue"))


def running_orders_by_country(spark: SparkSession, src: str, checkpoint: str, path_glob: str = CSV_GLOB) -> DataFrame:
    """Clean orders per country, kept in state."""
    counts = lambda rows: distinct_clean_arrivals(rows, "country").groupBy("country").agg(F.count(F.lit(1)).alias("orders"))
    return _totals(spark, src, checkpoint, lambda raw: valid_arrivals(raw, "country"), counts, "country string, orders long", path_glob)


def running_quality_funnel(spark: SparkSession, src: str, checkpoint: str, path_glob: str = CSV_GLOB) -> DataFrame:
    """The four-stage funnel over all arrived rows, from one streaming query.

    Every arriving row counts once as 'raw'; the de-duplicated rows (digest
    state) count under their first failing stage, or 'clean'. Both branches
    read the same source, so each micro-batch counts the same files in both.
    """

    def staged(raw: DataFrame) -> DataFrame:
        normalized = normalize_orders(raw.withColumn(ROW_KEY, row_key()), prefix=NORMALIZED)
        return normalized.select(ROW_KEY, F.coalesce(stage_expression(), F.lit("clean")).alias("kind"))

    def kinds(arrivals: DataFrame) -> DataFrame:
        raw = arrivals.select(F.lit("raw").alias("kind"))
        distinct = arrivals.dropDuplicates([ROW_KEY]).drop(ROW_KEY)
        return raw.unionByName(distinct).groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))

    counts_by_kind = _totals(spark, src, checkpoint, staged, kinds, "kind string, rows long", path_glob)
    rows = F.col("rows")
    counts = counts_by_kind.agg(
        F.sum(F.when(F.col("kind") == "raw", rows)).alias("raw_rows"),
        F.sum(F.when(F.col("kind") != "raw", rows)).alias("distinct_rows"),
        *[F.coalesce(F.sum(F.when(F.col("kind") == s, rows)), F.lit(0)).alias(s) for s in ("mandatory", "email", "numeric")],
    )
    return funnel_rows(counts)


__all__ = [
    "running_revenue_by_status",
    "running_orders_by_country",
    "running_quality_funnel",
]
