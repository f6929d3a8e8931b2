"""How often the rows of large tables are shuffled, on order rows made up for these tests."""

import re

import tablewash.queries as Q
from conftest import frame
from tablewash.operators import assemble
from tablewash.plans import sizing
from tablewash.plans.orders import clean_orders, clean_orders_by_order, counted_rows, grouped_for_write
from tablewash.streaming.running import running_revenue_by_status

ROWS = [
    (order, name, email, "2023-04-09", product, "2", "1.50", "Peru", status, None, file)
    for order, name, email, product, status, file in [
        ("Q1", "Ida", "ida@holm.example", "Tent", "paid", "a.csv"),
        ("Q1", "Ida", "ida@holm.example", "Tent", "paid", "b.csv"),
        (" Q1", "Ida", "i@holm.example", "Rope", " PAID", "b.csv"),
        ("Q2", "Ida", "ida@holm.example", "Oar", "returned", "b.csv"),
        ("Q3", "Bo", None, "Oar", None, "b.csv"),
        ("null", "Bo", None, "Oar", "paid", "b.csv"),
        ("", "Bo", None, "Oar", "paid", "b.csv"),
    ]
]


def exchanges(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange " in line]


def test_rows_travel_as_one_text_and_come_back_unchanged(spark):
    # Made-up values with the signs that keep packed values apart.
    odd = [None, "", " ", "\x1e", "\x1f", "\x1e0", "\x1e1", "\x1e\x1f", "\x1f\x1e", "a\x1fb", "é|"]
    rows = [tuple(odd[(i * k + k) % len(odd)] for k in range(1, 11)) + ("a.csv",) for i in range(len(odd))]
    raw = frame(spark, rows + rows[:3])
    found = grouped_for_write(raw)
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("customer_name" in k for k in keys)
    order = lambda df: sorted(map(repr, df.collect()))
    assert order(found) == order(counted_rows(raw)) and found.columns == counted_rows(raw).columns


def test_rewriting_cleans_once(spark, sf001, monkeypatch):
    write, plans = Q.write_table, []

    def noted(rows, *args, **options):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *args, **options)

    monkeypatch.setattr(Q, "write_table", noted)
    Q.write_partitioned(spark, sf001)
    assert len(plans) == 2 and all("InMemoryTableScan" in p for p in plans)


def test_orders_are_assembled_in_one_shuffle(spark):
    raw = frame(spark, ROWS)
    found = assemble.assemble_orders(clean_orders_by_order(raw))
    assert len(exchanges(found)) == 1
    assert sorted(found.collect()) == sorted(assemble.assemble_orders(clean_orders(raw)).collect())


def test_only_orders_with_several_addresses_are_links(spark, monkeypatch):
    links = []
    monkeypatch.setattr(assemble, "components", lambda df, run=assemble.components: links.extend(df.collect()) or run(df))
    found = assemble.customer_master(clean_orders_by_order(frame(spark, ROWS))).collect()
    assert [tuple(r) for r in links] == [("i@holm.example", "ida@holm.example")]
    assert {r.customer_id: r.orders for r in found} == {"Q1": 2, "Q3": 1}


def test_running_totals_store_only_what_they_count(spark, tmp_path):
    rows = frame(spark, ROWS).drop("source_file")
    rows.write.csv(f"{tmp_path}/in", header=True)
    found = running_revenue_by_status(spark, f"{tmp_path}/in", f"{tmp_path}/checkpoint")
    assert {r.status: (r.orders, r.revenue) for r in found.collect()} == {"paid": (2, 6.0), "returned": (1, 3.0), None: (1, 3.0)}
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/checkpoint/prepared")
    assert stored.columns == ["_row_key", "status", "order_total"]
    assert stored.count() == 5  # the copy goes later, the two rows without an order number are gone


def test_large_files_are_dealt_out_in_more_parts(spark, tmp_path, monkeypatch):
    frame(spark, ROWS).repartition(2).write.csv(f"{tmp_path}/in", header=True)
    raw = spark.read.csv(f"{tmp_path}/in", header=True)
    parts = lambda: re.search(r"rangepartitioning\(.*, (\d+)\)", exchanges(grouped_for_write(raw))[0])[1]
    assert parts() == spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(sizing, "BYTES_PER_WRITER", 10)
    assert int(parts()) > 40
    assert sorted(map(repr, grouped_for_write(raw).collect())) == sorted(map(repr, counted_rows(raw).collect()))
