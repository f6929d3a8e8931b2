"""Column layout and fixed values of the orders data set."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import types as T

# The ten data columns of a raw order file, in header order.
DATA_COLUMNS = (
    "order_id",
    "customer_name",
    "email",
    "order_date",
    "product",
    "quantity",
    "unit_price",
    "country",
    "status",
    "notes",
)

# Key of the file a raw row was read from; never part of a row's identity.
SOURCE_COLUMN = "source_file"

# Version stamped on every clean row.
PIPELINE_VERSION = "1.0.0"

# Columns of the clean table, with the partition column last as it reads back.
CLEAN_COLUMNS = (
    "order_id",
    "customer_name",
    "email",
    "order_date",
    "product",
    "quantity",
    "unit_price",
    "country",
    "notes",
    "order_total",
    "cleaned_at",
    "pipeline_version",
    "status",
)

PARTITION_COLUMN = "status"

# Columns that the steps add to raw rows begin with a control character, which no header has;
# everything else in a raw table is data.
_ADDED = "\x1f"
COPIES, KEEPER, STAGE, ARRIVED, ORDER, PACKED = (f"{_ADDED}{c}" for c in ("copies", "keeper", "stage", "arrived", "order", "packed"))
NORMALIZED = f"{_ADDED}norm_"  # before the name of the column it is made of


def data_columns(columns: Iterable[str]) -> list[str]:
    """The data columns of a raw table: the ten usual ones as far as present, and any others."""
    return [c for c in columns if c != SOURCE_COLUMN and not c.startswith(_ADDED)]


_CLEAN_TYPES = {"quantity": T.IntegerType(), "unit_price": T.DoubleType(), "order_total": T.DoubleType()}

CLEAN_SCHEMA = T.StructType(
    [T.StructField(c, _CLEAN_TYPES.get(c, T.StringType()), True) for c in CLEAN_COLUMNS]
)

# Names of the cleansing stages that can drop a row, in the order they run.
STAGES = ("duplicates", "mandatory", "email", "numeric")
