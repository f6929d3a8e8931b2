"""Schema discovery, schema sync and registration over small files written here."""

import os

from tablewash.plans.crawl import crawl_raw
from tablewash.sources import catalog as C
from tablewash.workspace import new_run_dir


def _csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_type_inference_rules(spark):
    df = spark.createDataFrame(
        [("1", "1", "1.5", "true", " 2", None, "NaN"), ("-7", "3000000000", "1e3", "FALSE", "3", None, "2")],
        "a string, b string, c string, d string, e string, f string, g string",
    )
    got = {r.column_name: r.data_type for r in C.infer_column_types(df).collect()}
    assert got == {"a": "int", "b": "bigint", "c": "double", "d": "boolean", "e": "string", "f": "string", "g": "double"}


def test_sync_reports_and_merges(spark):
    stored = spark.createDataFrame(
        [(1, "order_id", "bigint"), (2, "quantity", "BIGINT"), (3, "discount_code", "string")], C.DEFINITION_SCHEMA
    )
    found = spark.createDataFrame(
        [(1, "order_id", "string"), (2, "quantity", "bigint"), (3, "notes", "string")], C.DEFINITION_SCHEMA
    )
    changes = {r.column_name: (r.change_kind, r.old_type, r.new_type) for r in C.schema_changes(stored, found).collect()}
    assert changes == {"order_id": ("retyped", "bigint", "string"), "discount_code": ("removed", "string", None),
                       "notes": ("added", None, "string")}
    merged = [(r.ordinal_position, r.column_name, r.data_type) for r in C.merged_definition(stored, found).orderBy("ordinal_position").collect()]
    assert merged == [(1, "order_id", "string"), (2, "quantity", "bigint"), (3, "notes", "string"), (4, "discount_code", "string")]


def test_partition_column_is_text(spark, tmp_path):
    spark.createDataFrame([("a", "1"), ("b", "2")], "x string, status string").write.partitionBy("status").parquet(str(tmp_path / "t"))
    found = {r.column_name: r.data_type for r in C.infer_schema(spark, str(tmp_path / "t"), partitions=("status",)).collect()}
    assert found == {"x": "string", "status": "string"}
    lines = spark.createDataFrame([("5\n", "true\n", "1.5\n")], "a string, b string, c string")
    assert {r.data_type for r in C.infer_column_types(lines).collect()} == {"string"}


def test_saved_results_come_back_unchanged(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS test_results")
    statement = "SELECT ' a ' AS x, 'two\\nlines' AS x, '' AS z, 7 AS n, array(1, 2) AS list, CAST(NULL AS STRING) AS gone, NULL AS void"
    result = C.run_sql(spark, statement, "test_results", str(tmp_path / "saved"))
    assert [tuple(r) for r in result.collect()] == [(" a ", "two\nlines", "", 7, [1, 2], None, None)]
    saved = spark.read.options(header="true", multiLine="true").csv(str(tmp_path / "saved")).collect()
    assert [tuple(r)[:2] + tuple(r)[3:5] for r in saved] == [(" a ", "two\nlines", "7", "[1,2]")]
    assert spark.catalog.currentDatabase() == "default"


def test_tables_over_files_with_other_headers_bind_by_name(spark, tmp_path):
    prefix = str(tmp_path / "raw" / "mixed") + "/"
    # Made-up counts whose columns change places.
    _csv(prefix + "a.csv", "crate,weight\nC1,5\n")
    _csv(prefix + "b.csv", "weight,crate,lid\n70,C2,true\n")
    found = {r.column_name: r.data_type for r in C.infer_schema(spark, prefix, "csv").collect()}
    assert found == {"crate": "string", "weight": "int", "lid": "boolean"}
    stored = spark.createDataFrame([(1, "seal", "string")], C.DEFINITION_SCHEMA)
    crawl = crawl_raw(spark, prefix, stored, "test_mixed", new_run_dir(spark, "test-mixed"))
    rows = spark.table(crawl.table_name).select("crate", "weight", "lid", "seal").collect()
    assert sorted(map(tuple, rows)) == [("C1", 5, None, None), ("C2", 70, True, None)]
