"""The partitioned Parquet clean table: write, read back, prune, inventory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.sources.raw import NAMED_SCHEMA, OTHERS
from tablewash.spec import CLEAN_SCHEMA, PARTITION_COLUMN


# The incrementally grown table, which also holds a map of the columns that only some files have.
GROWN_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields[:-1], NAMED_SCHEMA[OTHERS], CLEAN_SCHEMA.fields[-1]])


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = (PARTITION_COLUMN,),
    rebalance: bool = True,
) -> None:
    """Replace everything at ``path`` with Snappy Parquet partitioned by ``by``.

    The overwrite is static whatever the session's partition overwrite mode,
    so partition values that no longer occur disappear. ``rebalance`` lets
    adaptive execution cut the rows of each partition value into evenly sized
    files, instead of every task writing a small file for every value.
    """
    out = df.hint("rebalance", *by) if rebalance else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("compression", "snappy")
        .partitionBy(*by)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Read the table back with its known schema: partition values stay text and an
    empty output still has columns. Null and empty values both read back as null."""
    return spark.read.schema(schema).parquet(path)


def read_grown(spark: SparkSession, path: str) -> DataFrame:
    """The incrementally grown table with a column for everything its files had, as the batch job stores it."""
    rows = read_partitioned(spark, path, GROWN_SCHEMA)
    names = sorted(r[0] for r in rows.select(F.explode(F.map_keys(OTHERS))).distinct().collect())
    usual = CLEAN_SCHEMA.names
    return rows.select(*usual[:9], *[F.col(OTHERS)[name].alias(name) for name in names if name not in usual], *usual[9:])


def read_partition(
    spark: SparkSession, path: str, value: str, by: str = PARTITION_COLUMN, schema: T.StructType = CLEAN_SCHEMA
) -> DataFrame:
    """The rows of one partition value; the scan lists only that partition's files."""
    return read_partitioned(spark, path, schema).filter(F.col(by) == F.lit(value))


def partition_inventory(
    spark: SparkSession, path: str, by: str = PARTITION_COLUMN, schema: T.StructType = CLEAN_SCHEMA
) -> DataFrame:
    """Per partition: data files, their bytes and the rows stored in them."""
    files = (
        read_partitioned(spark, path, schema)
        .select(by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        .groupBy(by, "file", "size")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return files.groupBy(by).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.sum("rows").cast("bigint").alias("row_count"),
    )
