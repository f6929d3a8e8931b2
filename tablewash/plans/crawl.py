"""Crawls: discover raw and clean table schemas and keep the catalog in step.

A crawl of the raw prefix infers each header column's type from the text,
compares it with the stored definition, writes added and retyped columns into
it, keeps (and only reports) removed ones, and registers the raw files as
``<database>.raw_<last directory>``. A CSV table binds columns by position, so where the files'
headers differ a Parquet copy of their rows is registered instead, each value under its own name. A crawl of the output registers the
partitioned clean table and discovers its partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.sources import catalog as C
from tablewash.sources.raw import files_by_header, read_raw_csv
from tablewash.workspace import new_run_dir, shared_root


@dataclass
class RawCrawl:
    table_name: str
    discovered: DataFrame
    changes: DataFrame
    definition: DataFrame


def raw_table_name(prefix: str, table_prefix: str = "raw_") -> str:
    """``raw_`` plus the last directory of the prefix: raw/orders/ gives raw_orders."""
    return table_prefix + prefix.rstrip("/").rsplit("/", 1)[-1]


def crawl_raw(
    spark: SparkSession,
    raw_prefix: str,
    stored: DataFrame,
    database: str = "lake_db",
    database_location: str | None = None,
) -> RawCrawl:
    """Crawl the CSV files under ``raw_prefix`` against the ``stored`` definition
    (ordinal_position, column_name, data_type) and register the result.

    The copy that files with different headers need is as old as the crawl."""
    shared_root(spark)
    raw = read_raw_csv(spark, raw_prefix)
    discovered = C.infer_column_types(raw).checkpoint()  # one scan for all that follows
    definition = C.merged_definition(stored, discovered)
    columns = [(r.column_name, r.data_type) for r in definition.orderBy("ordinal_position").collect()]
    C.ensure_database(spark, database, database_location)
    location, fmt, options = raw_prefix, "csv", {"header": "true", "recursiveFileLookup": "true"}
    if len(files_by_header(spark, raw_prefix)) > 1:
        location, fmt, options = new_run_dir(spark, "raw-copy"), "parquet", {}
        typed = [(F.col(f"`{c}`") if c in raw.columns else F.lit(None)).try_cast(kind).alias(c) for c, kind in columns]
        raw.select(*typed).write.parquet(location)
    name = C.register_table(spark, database, raw_table_name(raw_prefix), location, fmt, columns, options=options)
    return RawCrawl(name, discovered, C.schema_changes(stored, discovered), definition)


def lake_tables(spark: SparkSession, catalog_columns: DataFrame, database: str = "lake_db") -> DataFrame:
    """Tables of ``database``: the stored ones, with definitions registered in
    this session taking the place of their stored versions."""
    stored = C.stored_tables(catalog_columns, database)
    registered = C.table_definitions(spark, database)
    kept = stored.join(registered.select("table_name"), "table_name", "left_anti")
    return kept.unionByName(registered).select(
        "table_name", F.col("column_count").cast("int").alias("column_count"), "partition_columns"
    )
