"""Which storage events start a run, on made-up event records."""

from datetime import datetime

from tablewash.streaming.arrivals import announced_files, first_creation, ignored_events, trigger_runs

EVENTS = [
    (1, datetime(2024, 1, 2, 10), "ObjectCreated:Put", "b", "raw/orders/2024/01/02/a.csv", 10),
    (1, datetime(2024, 1, 2, 10), "ObjectCreated:Put", "b", "raw/orders/2024/01/02/a.csv", 10),
    (2, datetime(2024, 1, 3, 10), "ObjectCreated:CompleteMultipartUpload", "b", "raw/orders/a.csv", 10),
    (3, datetime(2024, 1, 4, 10), "ObjectCreated:Put", "b", "raw/orders/2024/01/02/a.csv", 11),
    (4, datetime(2024, 1, 5, 10), "ObjectCreated:Put", "b", "raw/ORDERS/x.csv", 1),
    (5, datetime(2024, 1, 5, 11), "ObjectCreated:Put", "b", "raw/orders-archive/x.csv", 1),
    (6, datetime(2024, 1, 5, 12), "ObjectCreated:Put", "b", "raw/orders/x.CSV", 1),
    (7, datetime(2024, 1, 5, 13), "ObjectCreated:Put", "b", "raw/orders/x.csv.tmp", 1),
    (8, datetime(2024, 1, 5, 14), "ObjectRemoved:Delete", "b", "raw/orders/x.csv", None),
    (8, datetime(2024, 1, 5, 14), "ObjectRemoved:Delete", "b", "raw/orders/x.csv", None),
]
SCHEMA = "event_id bigint, event_time timestamp, event_name string, bucket string, object_key string, size_bytes bigint"


def test_trigger_selection(spark):
    events = spark.createDataFrame(EVENTS, SCHEMA)
    runs = trigger_runs(events).collect()
    assert sorted(r.event_id for r in runs) == [1, 1, 2, 3]
    files = {r.object_key: (r.deliveries, r.uploads) for r in announced_files(events).collect()}
    assert files == {"raw/orders/2024/01/02/a.csv": (3, 2), "raw/orders/a.csv": (1, 1)}
    reasons = {r.event_id: r.reason for r in ignored_events(events).collect()}
    assert reasons == {4: "outside_prefix", 5: "outside_prefix", 6: "wrong_suffix", 7: "wrong_suffix", 8: "not_created"}
    first = {r.object_key: r.first_event_time for r in first_creation(events).collect()}
    assert first["raw/orders/2024/01/02/a.csv"] == datetime(2024, 1, 2, 10) and "raw/orders/x.csv" not in first
