"""Merging the small files of the incrementally grown clean table.

Every batch of the incremental job leaves at least one file per status. ``compact_table`` follows
that table and copies the rows of all files added since its last run into a second table of
few large files, which is the one for reports to read. The incremental job's own files and
checkpoint stay as they are, so it goes on undisturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.sources.partitioned import GROWN_SCHEMA, read_partitioned, write_partitioned


def compact_table(spark: SparkSession, src: str, dst: str, checkpoint: str) -> None:
    """Bring the compacted table at ``dst`` up to date with the clean table at ``src``.

    Each run writes one folder, named by its number in ``checkpoint``. A run that fails is
    repeated by the next call with the same files and replaces its folder, so no row is lost or
    doubled. Without new files nothing is written.
    """

    def rewrite(rows: DataFrame, run: int) -> None:
        # Streams may run without adaptive execution, which cuts each status into even files.
        rows.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        write_partitioned(rows, f"{dst}/run={run}")

    added = spark.readStream.schema(GROWN_SCHEMA).option("maxFileAge", "36500d").parquet(src)
    writer = added.writeStream.foreachBatch(rewrite).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the compacted table, without the number of the run that wrote them."""
    return read_partitioned(spark, path).drop("run")
