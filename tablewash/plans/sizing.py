"""Session sizing for the command-line jobs, which create their own session.

Library functions never change the caller's session settings; only a command that built
the session itself applies these, and only to settings the user left unset. Streams run in
copies of the session, which have settings of their own.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Target bytes of raw input per shuffle partition of the de-duplicating aggregate.
BYTES_PER_PARTITION = 256 * 1024 * 1024

# Bytes of input files whose rows a task can hold in memory even if the files are compressed tenfold.
BYTES_PER_WRITER = 16 * 1024 * 1024


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's summary."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hadoop_path).getLength())


def writers_needed(df: DataFrame) -> int | None:
    """In how many parts the rows of ``df``'s files fit in memory, if the session's shuffle partitions are fewer.

    Tasks that hold more rows than that write them to disk and read them again, once for
    dropping copies and once for sorting.
    """
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def length(file: str) -> int:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        return path.getFileSystem(conf).getFileStatus(path).getLen()

    with ThreadPoolExecutor(32) as readers:
        wanted = sum(readers.map(length, df.inputFiles())) // BYTES_PER_WRITER + 1
    return wanted if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def _explicit(spark: SparkSession, key: str) -> bool:
    return spark.sparkContext.getConf().contains(key)


def size_for_input(spark: SparkSession, path: str) -> int:
    """Set shuffle partitions from the input size (unless set explicitly) and enable
    adaptive execution; returns the partition count in effect."""
    if not _explicit(spark, "spark.sql.adaptive.enabled"):
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    if not _explicit(spark, "spark.sql.shuffle.partitions"):
        wanted = max(spark.sparkContext.defaultParallelism, input_bytes(spark, path) // BYTES_PER_PARTITION + 1)
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def keep_state_in_rocksdb(stream_session: SparkSession, caller: SparkSession) -> None:
    """Keep the state of streams started in ``stream_session`` in RocksDB, off the JVM heap and
    within a fixed memory, as far as the caller's session names nothing else."""
    store = "spark.sql.streaming.stateStore"
    for key, value in {
        f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{store}.rocksdb.boundedMemoryUsage": "true",
        f"{store}.rocksdb.changelogCheckpointing.enabled": "true",  # a batch stores its changes, not whole files
        f"{store}.rocksdb.trackTotalNumberOfRows": "false",  # counting them reads each key once more
    }.items():
        if caller.conf.get(key, None) is None:
            stream_session.conf.set(key, value)
