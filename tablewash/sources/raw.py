"""Reading raw order files.

Every file under a prefix is read with its header row giving the column
names and every column kept as text; nothing is trimmed or cast. An empty
field reads as null, while a field of spaces stays as it is.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.spec import DATA_COLUMNS

# Reader options of a raw order file. Directories below the prefix are dates,
# not partition columns, so they are listed recursively.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "recursiveFileLookup": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Writer options that keep leading and trailing spaces, which the CSV writer
# strips by default.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def text_schema(columns: Sequence[str] = DATA_COLUMNS) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def literal_path(path: str) -> str:
    """A path whose special characters stand for themselves."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _first_line(spark: SparkSession, file: str) -> str:
    """A file's first line; only its first bytes are read, also of compressed files."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    data = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        stream = codec.createInputStream(data) if codec else data
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return next((line for line in iter(lines.readLine, None) if line.strip()), "")  # blank lines before the header don't count
    finally:
        data.close()


def files_by_header(spark: SparkSession, path: str | Sequence[str], path_glob: str | None = None) -> dict[str, list[str]]:
    """The files under ``path`` by their first line, as paths to read; empty files are left out.

    Spark lists the files, and the driver opens each of them for its first line, many at a time.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = sorted((reader.option("pathGlobFilter", path_glob) if path_glob else reader).load(path).inputFiles())
    found: dict[str, list[str]] = {}
    with ThreadPoolExecutor(32) as readers:
        for file, header in zip(files, readers.map(lambda f: _first_line(spark, f), files)):
            if header:
                found.setdefault(header, []).append(literal_path(unquote(file)))
    return found


def read_raw_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
    path_glob: str | None = None,
) -> DataFrame:
    """All files under ``path`` as text columns named by the header row.

    Files may differ in their columns and in the columns' order: those with
    equal headers are read together, and a column that a file lacks is null in
    its rows. ``files_by_header`` tells how the headers are found. With ``columns``
    the header is skipped unread, and every file has to have that layout.
    """
    if columns is None:
        groups = files_by_header(spark, path, path_glob)
        if len(groups) > 1:
            parts = [spark.read.options(**{**CSV_READ_OPTIONS, **(options or {})}).csv(files) for files in groups.values()]
            return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    reader = spark.read.options(**{**CSV_READ_OPTIONS, **(options or {})})
    if columns is not None:
        reader = reader.schema(text_schema(columns))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.csv(path if isinstance(path, str) else list(path))


OTHERS = "others"
# Raw rows of files with any header: the ten usual columns, and a map of what else a row has.
NAMED_SCHEMA = T.StructType([*text_schema().fields, T.StructField(OTHERS, T.MapType(T.StringType(), T.StringType()))])


def with_others(raw: DataFrame) -> DataFrame:
    """Rows of ``read_raw_csv`` in the layout of ``NAMED_SCHEMA``. Nulls are left out of the map and its keys are in order, so equal rows have equal maps."""
    names = sorted(c for c in raw.columns if c not in DATA_COLUMNS)
    entries = [F.struct(F.lit(c).alias("key"), F.col(f"`{c}`").alias("value")) for c in names]
    others = F.map_from_entries(F.filter(F.array(*entries), lambda e: e["value"].isNotNull())) if names else F.create_map()
    usual = [(F.col(c) if c in raw.columns else F.lit(None).cast("string")).alias(c) for c in DATA_COLUMNS]
    return raw.select(*usual, others.cast("map<string,string>").alias(OTHERS))
