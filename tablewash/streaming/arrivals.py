"""Which storage events start a cleansing run, and which raw files they announce.

An upload starts a run when its event is an object creation under the raw
order prefix with a ``.csv`` key; the tests are exact and case-sensitive, so
``raw/ORDERS/``, ``raw/orders-archive/``, ``.CSV`` and ``.csv.tmp`` start
nothing. Delivery is at least once: a redelivered record repeats its
``event_id`` exactly and starts another run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CREATED_PREFIX = "ObjectCreated:"
RAW_PREFIX = "raw/orders/"
CSV_SUFFIX = ".csv"


def is_created(event_name: Column) -> Column:
    return event_name.startswith(CREATED_PREFIX)


def triggers_run(event_name: Column, key: Column, prefix: str = RAW_PREFIX, suffix: str = CSV_SUFFIX) -> Column:
    """True for a record that starts a cleansing run."""
    return is_created(event_name) & key.startswith(prefix) & key.endswith(suffix)


def trigger_runs(events: DataFrame, prefix: str = RAW_PREFIX, suffix: str = CSV_SUFFIX) -> DataFrame:
    """One row per delivered record that starts a run, with the key the run receives."""
    return events.filter(triggers_run(F.col("event_name"), F.col("object_key"), prefix, suffix)).select(
        "event_id", "event_time", F.col("object_key").alias("triggered_by")
    )


def announced_files(events: DataFrame, prefix: str = RAW_PREFIX, suffix: str = CSV_SUFFIX) -> DataFrame:
    """Per announced key: first and last announcement, deliveries and distinct uploads."""
    selected = events.filter(triggers_run(F.col("event_name"), F.col("object_key"), prefix, suffix))
    return selected.groupBy("object_key").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("event_id").alias("uploads"),
    )


def ignored_events(events: DataFrame, prefix: str = RAW_PREFIX, suffix: str = CSV_SUFFIX) -> DataFrame:
    """One row per event that starts no run, with the first reason that applies."""
    name, key = F.col("event_name"), F.col("object_key")
    reason = (
        F.when(~is_created(name), F.lit("not_created"))
        .when(~key.startswith(prefix), F.lit("outside_prefix"))
        .when(~key.endswith(suffix), F.lit("wrong_suffix"))
    )
    return (
        events.select("event_id", "event_name", "object_key", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["event_id"])
    )


def first_creation(events: DataFrame) -> DataFrame:
    """Per object key, the time of its first creation event (``object_key``, ``first_event_time``)."""
    return (
        events.filter(is_created(F.col("event_name")))
        .groupBy("object_key")
        .agg(F.min("event_time").alias("first_event_time"))
    )


def latest_trigger_time(events: DataFrame, prefix: str = RAW_PREFIX, suffix: str = CSV_SUFFIX) -> DataFrame:
    """One row holding the time of the last record that starts a run."""
    return trigger_runs(events, prefix, suffix).agg(F.max("event_time").alias("last_trigger_time"))
