"""Ready-made jobs over a folder of stored tables.

Each function takes a session and the folder holding the Parquet tables
(``raw_orders``, ``upload_events``, ``catalog_columns``) and returns a
DataFrame. ``raw_orders`` holds the rows of the raw order files exactly as the
CSV reader yields them (plus ``source_file``), so jobs that start from raw
rows read it directly. Jobs that write (the clean table, saved reports) put
their output in a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.functions.rules import EMAIL_PATTERN
from tablewash.operators import assemble
from tablewash.operators import normalize as N
from tablewash.operators import reports as R
from tablewash.operators import sales
from tablewash.operators import validate as V
from tablewash.plans import orders as O
from tablewash.sources import catalog as C
from tablewash.sources.partitioned import partition_inventory as inventory_of
from tablewash.sources.partitioned import read_partition, read_partitioned, write_partitioned as write_table
from tablewash.sources.tables import read_table
from tablewash.spec import DATA_COLUMNS, SOURCE_COLUMN
from tablewash.streaming import arrivals as A
from tablewash.workspace import new_run_dir

LAKE_DATABASE = "lake_db"
LOOKUP_CUSTOMER = "Kestrel Bay Trading Co"
LOOKUP_STATUS = "pending"
RAW_COLUMNS = (*DATA_COLUMNS, SOURCE_COLUMN)


def raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw order rows."""
    return read_table(spark, base_dir, "raw_orders")


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "upload_events")


def stored_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_columns")


def clean(spark: SparkSession, base_dir: str, run_time: datetime | None = None) -> DataFrame:
    """The clean rows of the orders preset, computed lazily (not written)."""
    return O.clean_orders(raw_rows(spark, base_dir), run_time)


def _tidy(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = raw_rows(spark, base_dir).select(*RAW_COLUMNS)
    return N.nullify_literals(N.trim_strings(raw, DATA_COLUMNS), cols=DATA_COLUMNS)


# Row-wise steps -------------------------------------------------------------

def trim_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with leading and trailing spaces stripped from the ten data columns."""
    return N.trim_strings(raw_rows(spark, base_dir).select(*RAW_COLUMNS), DATA_COLUMNS)


def nullify_null_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed raw rows with NULL tokens (any case) turned into nulls."""
    return _tidy(spark, base_dir)


def title_case_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tidied raw rows with customer names and countries title-cased word by word."""
    return N.title_case(_tidy(spark, base_dir), O.NAME_COLUMNS)


def lower_case_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tidied raw rows with status and e-mail lower-cased."""
    return N.lower_case(_tidy(spark, base_dir), O.CODE_COLUMNS)


def normalize_order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw order date text with its yyyy-MM-dd value (null if no form fits)."""
    texts = raw_rows(spark, base_dir).select(F.col("order_date").alias("order_date_raw")).filter(
        F.col("order_date_raw").isNotNull()
    ).distinct()
    return texts.withColumn("order_date", N.normalize_date(F.col("order_date_raw")))


def cast_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct tidied quantity text with its integer value."""
    texts = _tidy(spark, base_dir).select(F.col("quantity").alias("quantity_raw")).filter(
        F.col("quantity_raw").isNotNull()
    ).distinct()
    return N.cast_integer(texts.withColumn("quantity", F.col("quantity_raw")), ["quantity"])


def cast_unit_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct tidied unit price text with its double value."""
    texts = _tidy(spark, base_dir).select(F.col("unit_price").alias("unit_price_raw")).filter(
        F.col("unit_price_raw").isNotNull()
    ).distinct()
    return N.cast_double(texts.withColumn("unit_price", F.col("unit_price_raw")), ["unit_price"])


def derive_order_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order id, typed quantity and price, and their rounded product, per raw row."""
    typed = N.cast_double(N.cast_integer(_tidy(spark, base_dir), ["quantity"]), ["unit_price"])
    return N.derive_total(typed).select("order_id", "quantity", "unit_price", "order_total")


def add_audit_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows stamped with the run time and the job version."""
    return N.add_audit_columns(raw_rows(spark, base_dir).select(*RAW_COLUMNS))


def drop_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct combination of the ten raw data columns."""
    return O.distinct_rows(raw_rows(spark, base_dir))


# Filters ----------------------------------------------------------------------

def require_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tidied, date-parsed rows that have every mandatory field."""
    dated = N.normalize_dates(_tidy(spark, base_dir), "order_date")
    return V.require_fields(dated, O.REQUIRED_COLUMNS, not_null=["order_date"])


def validate_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tidied, lower-cased rows whose e-mail is missing or well formed."""
    cased = N.lower_case(_tidy(spark, base_dir), O.CODE_COLUMNS)
    return V.validate_pattern(cased, "email", EMAIL_PATTERN, allow_null=True)


def validate_quantity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tidied rows whose quantity is a whole number from 1 to 10000."""
    typed = N.cast_integer(_tidy(spark, base_dir), ["quantity"])
    return V.validate_range(typed, "quantity", ge=1, le=O.QUANTITY_MAX)


def validate_unit_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tidied rows whose unit price is a number above zero."""
    typed = N.cast_double(_tidy(spark, base_dir), ["unit_price"])
    return V.validate_positive(typed, "unit_price")


# Reports on the clean rows --------------------------------------------------

def count_clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of clean rows."""
    return R.count_rows(clean(spark, base_dir)).limit(1)


def revenue_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows and revenue per status, most revenue first."""
    return R.revenue_by_status(clean(spark, base_dir))


def orders_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows per country, most first."""
    return R.orders_by_country(clean(spark, base_dir))


def top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten countries with most clean rows."""
    return R.top_countries(clean(spark, base_dir), 10)


def lookup_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """All clean rows of one customer, by exact name."""
    return V.lookup(clean(spark, base_dir), "customer_name", LOOKUP_CUSTOMER)


def preview_clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five clean rows."""
    return R.preview(clean(spark, base_dir), 5)


def repeated_order_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids on two or more clean rows, with their distinct products."""
    return R.repeated_keys(clean(spark, base_dir), "order_id", "product")


# Quality metrics ------------------------------------------------------------


def batch_only_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw files the batch job reads but a ``.csv`` file stream never does."""
    raw = raw_rows(spark, base_dir)
    return (
        raw.filter(~F.col(SOURCE_COLUMN).endswith(A.CSV_SUFFIX))
        .groupBy(SOURCE_COLUMN)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten customers with most clean rows, their revenue and share of rows."""
    return R.top_customers(clean(spark, base_dir), 10)


def sales_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, lines, units and revenue by month, country and status, with every subtotal."""
    return R.sales_cube(clean(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance."""
    return sales.products_bought_together(clean(spark, base_dir))


def reported_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order month's revenue as it was known at the end of every later month."""
    return sales.reported_revenue(raw_rows(spark, base_dir), A.first_creation(events(spark, base_dir)))


def assemble_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole orders with their lines, total and contradictions."""
    return assemble.assemble_orders(O.clean_orders_by_order(raw_rows(spark, base_dir)))


def customer_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, tied together by order numbers and e-mail addresses."""
    return assemble.customer_master(O.clean_orders_by_order(raw_rows(spark, base_dir)))


# Arrivals ---------------------------------------------------------------------

def arrival_trigger_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storage events that start a cleansing run, with the key passed on."""
    return A.trigger_runs(events(spark, base_dir))


def files_to_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Announced raw files with first and last announcement, deliveries and uploads."""
    return A.announced_files(events(spark, base_dir))


def ignored_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Storage events that start no run, with the reason."""
    return A.ignored_events(events(spark, base_dir))


# The job and its output -----------------------------------------------------


def write_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all clean rows, then rewrite without 'returned'; read back the location."""
    out = new_run_dir(spark, "rewrite")
    rows = O.clean_orders_for_write(raw_rows(spark, base_dir)).persist(StorageLevel.DISK_ONLY)  # cleaned once for both
    write_table(rows, out, rebalance=False)
    write_table(rows.filter(~F.coalesce(F.col("status") == "returned", F.lit(False))), out, rebalance=False)
    rows.unpersist()
    return read_partitioned(spark, out)


def stored_raw_definition(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored definition of lake_db.raw_orders in the catalog export."""
    return stored_columns(spark, base_dir).filter(
        (F.col("database_name") == LAKE_DATABASE) & (F.col("table_name") == "raw_orders")
    ).select("ordinal_position", "column_name", "data_type")


def discovered_raw_definition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column types a crawl of the raw files finds (their data columns, in header order)."""
    return C.infer_column_types(raw_rows(spark, base_dir), DATA_COLUMNS)


def sync_raw_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.schema_changes(stored_raw_definition(spark, base_dir), discovered_raw_definition(spark, base_dir))
