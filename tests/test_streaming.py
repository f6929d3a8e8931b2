"""The file-arrival stream over small CSV files written here, across a restart."""

import os

from tablewash.plans.orders import clean_orders
from tablewash.sources.raw import read_raw_csv
from tablewash.streaming.running import running_quality_funnel

HEADER = "order_id,customer_name,email,order_date,product,quantity,unit_price,country,status,notes\n"
# Made-up lines of an invented weaving supplier; the third lacks its product.
FIRST = [
    "T1,Nadia Rahim,nadia@loom.example,12/02/2023,Spindle,8,4.75,Morocco,packed,\n",
    "T2, joost vink,joost@dijk.example,2023-2-13,Twine,40,0.90,NETHERLANDS,Packed,\n",
    "T3,Sam Oduya,sam@loom.example,2023-02-13,,2,5.00,Kenya,packed,\n",
]
SECOND = [FIRST[0], "T4,Iris Cole,iris@hill.example,Feb 20 2023,Bobbin,15,1.10,Malta,sent,fragile\n"]


def _write(path, lines, stamp, header=HEADER):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "".join(lines))
    os.utime(path, (stamp, stamp))


def test_running_totals_before_and_after_arrivals(spark, tmp_path):
    from tablewash.streaming.running import running_orders_by_country, running_revenue_by_status

    src, fckpt = str(tmp_path / "raw" / "orders"), str(tmp_path / "fckpt")
    os.makedirs(src)
    assert running_orders_by_country(spark, src, str(tmp_path / "c")).count() == 0
    assert running_revenue_by_status(spark, src, str(tmp_path / "r")).columns == ["status", "orders", "revenue"]
    assert {r.rows_in for r in running_quality_funnel(spark, src, fckpt).collect()} == {0}
    _write(f"{src}/a.csv", FIRST, 1_700_000_000)
    running_quality_funnel(spark, src, fckpt)
    _write(f"{src}/b.csv", SECOND, 1_700_000_100)
    running_quality_funnel(spark, src, fckpt)
    funnel = {r.stage: (r.rows_in, r.rows_dropped) for r in running_quality_funnel(spark, src, fckpt).collect()}
    assert funnel["duplicates"] == (5, 1) and funnel["mandatory"] == (4, 1) and funnel["numeric"][1] == 0


def test_running_revenue_equals_batch_report(spark, tmp_path):
    from tablewash.operators.reports import revenue_by_status
    from tablewash.streaming.running import running_revenue_by_status

    src = str(tmp_path / "raw" / "orders")
    ckpt = str(tmp_path / "ckpt")
    _write(f"{src}/a.csv", FIRST, 1_700_000_000)
    running_revenue_by_status(spark, src, ckpt)
    _write(f"{src}/b.csv", SECOND, 1_700_000_100)
    streamed = running_revenue_by_status(spark, src, ckpt)
    after_restart = running_revenue_by_status(spark, src, ckpt)
    batch = revenue_by_status(clean_orders(read_raw_csv(spark, src, path_glob="*.csv")))
    expected = sorted(tuple(r) for r in batch.collect())
    assert sorted(tuple(r) for r in streamed.collect()) == expected
    assert sorted(tuple(r) for r in after_restart.collect()) == expected
