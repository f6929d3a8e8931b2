"""Catalog work of a crawler, done with Spark: schema discovery, registration,
schema change detection and queries by table name.

Column definitions are small tables (one row per column), so they are
handled as DataFrames and only the resulting DDL passes through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.sources.raw import CSV_WRITE_OPTIONS, read_raw_csv
from tablewash.workspace import shared_root

# Candidate types of a discovered text column, narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "boolean", "string")

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?(NaN|Infinity)\z"
_BOOLEAN_TEXT = r"^(?i)(true|false)\z"

DEFINITION_SCHEMA = "ordinal_position int, column_name string, data_type string"


def _accepts(col: Column, kind: str) -> Column:
    if kind == "int":
        return col.rlike(_INTEGER_TEXT) & col.try_cast("int").isNotNull()
    if kind == "bigint":
        return col.rlike(_INTEGER_TEXT) & col.try_cast("bigint").isNotNull()
    if kind == "double":
        return col.rlike(_DOUBLE_TEXT)
    if kind == "boolean":
        return col.rlike(_BOOLEAN_TEXT)
    return F.lit(True)


def infer_column_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Discovered type of each text column: the first of int, bigint, double,
    boolean, string that accepts every non-null value (all-null gives string).

    One aggregate pass over the data, partially aggregated in every task.
    """
    names = list(columns) if columns is not None else df.columns
    aggs = []
    for i, c in enumerate(names):
        v = F.col(f"`{c}`")
        for kind in INFERRED_TYPES[:-1]:
            aggs.append(F.bool_and(F.when(v.isNull(), F.lit(True)).otherwise(_accepts(v, kind))).alias(f"_{i}_{kind}"))
        aggs.append(F.count(v).alias(f"_{i}_n"))
    flags = df.agg(*aggs)
    rows = []
    for i, c in enumerate(names):
        kind = F.lit("string")
        for k in reversed(INFERRED_TYPES[:-1]):
            kind = F.when(F.coalesce(F.col(f"_{i}_{k}"), F.lit(False)) & (F.col(f"_{i}_n") > 0), F.lit(k)).otherwise(kind)
        rows.append(
            F.struct(F.lit(i + 1).alias("ordinal_position"), F.lit(c).alias("column_name"), kind.alias("data_type"))
        )
    return flags.select(F.inline(F.array(*rows)))


def schema_definition(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """(ordinal_position, column_name, data_type) of a schema, as the catalog stores it."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, DEFINITION_SCHEMA)


def infer_schema(spark: SparkSession, path: str, fmt: str = "parquet", options: Mapping[str, str] | None = None, partitions: Sequence[str] = ()) -> DataFrame:
    """Columns and types of the files at ``path`` as Spark reads them.

    For CSV the columns are those of all files' headers, and the types come from
    :func:`infer_column_types` over the text; for self-describing formats from the file schema. Partition columns named in
    ``partitions`` are text whatever their values look like.
    """
    if fmt == "csv":
        return infer_column_types(read_raw_csv(spark, path, options=options))
    found = spark.read.options(**(options or {})).format(fmt).load(path).schema
    return schema_definition(spark, T.StructType([T.StructField(f.name, T.StringType()) if f.name in partitions else f for f in found]))


def schema_changes(stored: DataFrame, discovered: DataFrame) -> DataFrame:
    """Changes from a stored definition to a discovered one, by exact column name.

    Types compare as lower-case names. One row per 'added', 'retyped' or
    'removed' column; unchanged columns give none.
    """
    old = stored.select("column_name", F.lower("data_type").alias("old_type"))
    new = discovered.select("column_name", F.lower("data_type").alias("new_type"))
    both = old.join(new, "column_name", "full_outer")
    kind = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("removed"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    return both.select("column_name", kind.alias("change_kind"), "old_type", "new_type").filter(
        F.col("change_kind").isNotNull()
    )


def merged_definition(stored: DataFrame, discovered: DataFrame) -> DataFrame:
    """The stored definition after a sync: the discovered columns in the files'
    order with their discovered types (so added and retyped columns are written),
    then the removed columns, kept at the end in their stored order.

    Files that bind columns by position (CSV) then read every present column in
    place, and a removed column reads as null instead of shifting the others."""
    old = stored.select("column_name", F.col("ordinal_position").alias("old_pos"), F.lower("data_type").alias("old_type"))
    new = discovered.select("column_name", F.col("ordinal_position").alias("new_pos"), F.lower("data_type").alias("new_type"))
    both = old.join(new, "column_name", "full_outer")
    ranked = both.select(
        "column_name",
        F.coalesce("new_type", "old_type").alias("data_type"),
        F.when(F.col("new_pos").isNotNull(), F.lit(0)).otherwise(F.lit(1)).alias("_removed"),
        F.coalesce("new_pos", "old_pos").alias("_pos"),
    )
    return ranked.select(
        F.row_number().over(Window.orderBy("_removed", "_pos")).cast("int").alias("ordinal_position"),
        "column_name",
        "data_type",
    )


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def _ddl_columns(definition: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in definition)


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    fmt: str,
    definition: Sequence[tuple[str, str]],
    partition_columns: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> str:
    """(Re-)register ``database.table`` as an external table over ``location``.

    ``definition`` lists (name, type) in order, partition columns last. An
    existing definition is replaced; the files are never touched. Partitions
    present under the location are discovered, so a scan by name sees every
    row. Returns the qualified name.
    """
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    parts = ""
    if partition_columns:
        parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_columns) + ")"
    spark.sql(
        f"CREATE TABLE {name} ({_ddl_columns(definition)}) USING {fmt}{opts}{parts} LOCATION '{location}'"
    )
    if partition_columns:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return f"{database}.{table}"


def register_partitioned(
    spark: SparkSession,
    path: str,
    database: str,
    table: str,
    schema: T.StructType,
    partition_columns: Sequence[str],
) -> str:
    """Register a partitioned Parquet output with its known schema and discover its partitions."""
    definition = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    return register_table(spark, database, table, path, "parquet", definition, partition_columns)


def table_definitions(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, column_count, partition_columns) of every table registered in ``database``."""
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        cols = spark.catalog.listColumns(f"{database}.{t.name}")
        parts = ",".join(c.name for c in cols if c.isPartition)
        rows.append((t.name, len(cols), parts))
    return spark.createDataFrame(rows, "table_name string, column_count int, partition_columns string")


def stored_tables(catalog_columns: DataFrame, database: str) -> DataFrame:
    """(table_name, column_count, partition_columns) from stored column definitions."""
    stored = catalog_columns.filter(F.col("database_name") == database)
    return stored.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("int").alias("column_count"),
        F.array_join(
            F.transform(
                F.array_sort(
                    F.collect_list(F.when(F.col("is_partition"), F.struct("ordinal_position", "column_name")))
                ),
                lambda s: s.getField("column_name"),
            ),
            ",",
        ).alias("partition_columns"),
    )


def as_csv_values(df: DataFrame) -> DataFrame:
    """Columns that CSV can't hold (arrays, maps, structs) as JSON, and untyped nulls as text."""
    names = [f"c{i}" for i in range(len(df.columns))]  # two columns of a result may have one name
    nested = (T.ArrayType, T.MapType, T.StructType)
    values = [
        F.to_json(name) if isinstance(f.dataType, nested) else F.col(name).cast("string") if isinstance(f.dataType, T.NullType) else F.col(name)
        for name, f in zip(names, df.schema)
    ]
    return df.toDF(*names).select(*values).toDF(*df.columns)


def run_sql(spark: SparkSession, sql: str, database: str, output: str | None = None) -> DataFrame:
    """Run ``sql`` with ``database`` as the current database; save the result as
    CSV with a header at ``output`` when given. Errors raise.

    The statement runs once: its typed result is checkpointed, and the CSV files are written
    from that copy. What is returned is the copy, since CSV can't tell an empty text from null."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        result = spark.sql(sql)
        if output is not None:
            shared_root(spark)
            result = result.checkpoint()
            as_csv_values(result).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(output)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return result
