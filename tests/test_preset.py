"""The orders preset, the job and the table layout on small rows built here."""

import os

from pyspark.sql import functions as F

from conftest import frame
from tablewash.operators import reports as R
from tablewash.plans.orders import clean_orders
from tablewash.sources.partitioned import partition_inventory, read_partition, read_partitioned, write_partitioned

# Made-up orders of an invented shop: two that only differ in padding, an exact copy, and one of each defect.
_OWEN = ("owen@quay.example", "09-06-2023", "Rope, 10 m", "3.9", "12.00", "canada", "  ", None, "n.csv")
ROWS = [
    ("K-11", "mira solberg", "mira@fjord.example", "7/11/2022", "Wool blanket", "4", "38.50", "norway", "Shipped", None, "n.csv"),
    ("K-11", "mira solberg", "mira@fjord.example", "7/11/2022", "Wool blanket", "4", "38.50", "norway", "Shipped", None, "m.csv"),
    ("K-12", "Tomas Vrba", "", "2022-11-08", "Kettle", "1", "61.25", "Czechia", "new", "gift", "n.csv"),
    ("K-13", "Lio Adeyemi", None, "2022/11/09", "Seed tray", "0", "2.10", "Ghana", "new", None, "m.csv"),
    ("K-14", " Null", "lio@farm.example", "2022-11-09", "Seed tray", "6", "2.10", "Ghana", "new", None, "m.csv"),
    ("K-15", "Pia Brandt", "PIA@ATELIER.EXAMPLE", "March 3 2023", "Easel", "12", "Infinity", "austria", " On Hold ", None, "m.csv"),
    ("K-16", "Pia Brandt", "pia@atelier.example", "31/04/2023", "Easel", "1", "75", "Austria", "new", None, "m.csv"),
    ("K-17", "Owen Tse", *_OWEN),
    ("K-17", " Owen Tse", *_OWEN),
]


def test_rewrite_removes_partitions_and_reads_null_status(spark, tmp_path):
    raw = frame(spark, ROWS)
    out = str(tmp_path / "clean")
    rows = clean_orders(raw)
    write_partitioned(rows, out)
    write_partitioned(rows.filter(F.col("status") != "on hold"), out)
    back = read_partitioned(spark, out)
    assert back.columns[-1] == "status"
    assert {r.status for r in back.select("status").distinct().collect()} == {"shipped"}
    write_partitioned(rows, out)
    assert read_partitioned(spark, out).filter(F.col("status").isNull()).count() == 2
    inventory = {r.status: r.row_count for r in partition_inventory(spark, out).collect()}
    assert inventory == {"shipped": 1, "on hold": 1, None: 2}


def test_partition_pruning_and_no_python(spark, tmp_path):
    raw = frame(spark, ROWS)
    out = str(tmp_path / "clean")
    write_partitioned(clean_orders(raw), out)
    plan = read_partition(spark, out, "on hold")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(status" in plan and "on hold" in plan
    job_plan = clean_orders(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in job_plan and "ArrowEval" not in job_plan


def test_row_wise_steps_and_deduplication_plans(spark, tmp_path):
    from tablewash.operators.normalize import trim_strings
    from tablewash.plans.orders import counted_rows

    frame(spark, ROWS).coalesce(1).write.parquet(str(tmp_path / "one"))
    raw = spark.read.parquet(str(tmp_path / "one"))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan(trim_strings(raw))
    above, below = plan(counted_rows(raw)).split("Exchange", 1)
    assert "partial_count" in below


def test_revenue_is_exact(spark):
    # Made-up amounts whose sum as doubles is off by a cent or more.
    rows = spark.range(3_000_000).select(F.lit("x").alias("status"), F.lit(90_000_000_000.07).alias("order_total"))
    assert R.revenue_by_status(rows).first().revenue == 270_000_000_000_210_000.0
    odd = spark.createDataFrame([("a", 1.5), ("a", float("inf")), ("b", 1e30), ("b", 2.0), ("c", float("nan")), ("d", 0.1), ("d", 0.2)], "status string, order_total double")
    found = {r.status: r.revenue for r in R.revenue_by_status(odd).collect()}
    assert found["a"] == float("inf") and found["b"] == 1e30 and found["c"] != found["c"] and found["d"] == 0.3
