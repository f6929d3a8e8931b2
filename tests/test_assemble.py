"""Orders, customers and the compacted table, on made-up lines and on stored tables."""

import math

import tablewash.queries as Q
from conftest import frame
from tablewash.operators.assemble import assemble_orders, customer_master
from tablewash.plans.orders import clean_orders
from tablewash.sources.partitioned import partition_inventory, read_partitioned
from tablewash.streaming.compact import compact_table, read_compacted


def line(order_id, name, email, product="Oar", quantity="2", price="1.50", country="Peru", status="paid", date="2023-04-09"):
    """One order row made up for these tests."""
    return (order_id, name, email, date, product, quantity, price, country, status, None, "f.csv")


def test_order_joins_its_lines_and_names_contradictions(spark):
    rows = [
        line("Q1", "Ida Holm", "ida@holm.example", "Tent", price="10.25"),
        line("Q1", " Ida Holm", "ida@holm.example", "Tent", price="10.25"),  # the same line, sent again with padding
        line("Q1", "Ida Holm", None, "Rope", country="Chile"),
        line("Q2", "Bo", None, price="NaN", status=None),
    ]
    first, second = assemble_orders(clean_orders(frame(spark, rows))).orderBy("order_id").collect()
    assert [tuple(x) for x in first.lines] == [("Rope", 2, 1.5, 3.0), ("Tent", 2, 10.25, 20.5)]
    assert (first.line_count, first.order_total, first.country, first.email) == (2, 23.5, "Chile", "ida@holm.example")
    assert first.conflicts == ["country"]
    assert math.isnan(second.order_total) and second.status is None and second.conflicts == []


def test_customers_are_chained_by_orders_and_addresses(spark):
    rows = [
        line("K5", "Ann", "a@x.example"),
        line("K4", "Ann", "a@x.example", date="2022-01-02"),
        line("K4", "Anna", "b@x.example"),
        line("K3", "Ann", "b@x.example"),
        line("K1", "Ann", None),
        line("K2", "Ann", None),
        line("K2", "Ann", None, "Mast"),
    ]
    got = {r.customer_id: r for r in customer_master(clean_orders(frame(spark, rows))).collect()}
    assert {k: (r.orders, r.emails, r.revenue) for k, r in got.items()} == {
        "K1": (1, [], 3.0), "K2": (1, [], 6.0), "K3": (3, ["a@x.example", "b@x.example"], 12.0),
    }
    assert (got["K3"].customer_name, got["K3"].first_order_date, got["K3"].last_order_date) == ("Ann", "2022-01-02", "2023-04-09")
    assert customer_master(clean_orders(frame(spark, []))).count() == 0


def test_customers_equal_a_plain_search(spark, sf001):
    top = {}

    def find(x):
        while top.setdefault(x, x) != x:
            x = top[x]
        return x

    for order_id, email in Q.clean(spark, sf001).select("order_id", "email").distinct().collect():
        a, b = find((0, order_id)), find((1, email) if email is not None else (0, order_id))
        top[max(a, b)] = min(a, b)
    orders = {}
    for node in list(top):
        if node[0] == 0:
            orders[find(node)[1]] = orders.get(find(node)[1], 0) + 1
    assert {r.customer_id: r.orders for r in Q.customer_master(spark, sf001).collect()} == orders


def test_compacting_keeps_rows_and_follows_the_table(spark, sf001, tmp_path):
    grown, packed, progress = (str(tmp_path / n) for n in ("grown", "packed", "progress"))
    Q.clean(spark, sf001).repartition(12).write.partitionBy("status").parquet(grown)
    before = read_partitioned(spark, grown)
    compact_table(spark, grown, packed, progress)
    after = read_compacted(spark, packed)
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    assert {r.files for r in partition_inventory(spark, packed).collect()} == {1}
    compact_table(spark, grown, packed, progress)
    assert read_compacted(spark, packed).count() == before.count()
    before.limit(5).write.mode("append").partitionBy("status").parquet(grown)
    compact_table(spark, grown, packed, progress)
    assert read_compacted(spark, packed).count() == read_partitioned(spark, grown).count()
