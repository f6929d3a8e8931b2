"""A key of its own for every row of a table whose ids may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.workspace import new_run_dir


def with_row_keys(docs: DataFrame, id_col: str, key: str) -> DataFrame:
    """Add ``key``, a whole number that no other row has, in the order of ids and then of rows; those without an id come last.

    Ids that don't repeat are the keys themselves. Otherwise the rows are stored once in
    order, so that every later reading sees the same keys.
    """
    own = F.col(id_col).cast("long")
    rows, ids = docs.agg(F.count("*"), F.count_distinct(own)).first()
    if rows == ids:
        return docs.withColumn(key, own)
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "row-keys")
    place = F.monotonically_increasing_id()
    placed = docs.withColumn(key, place).orderBy(own.asc_nulls_last(), key).withColumn(key, place)
    placed.write.parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
