"""Reading raw CSV files written here: values kept exactly, extra columns passed through."""

import os

from pyspark.sql import functions as F

from tablewash.operators.normalize import trim_strings
from tablewash.sources.raw import CSV_WRITE_OPTIONS, read_raw_csv


def _csv(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_values_kept_exactly(spark, tmp_path):
    root = str(tmp_path / "depot")
    # A made-up line of an invented boatyard: padded text, a field of spaces, a quoted comma, and nothing at the end. Blank lines come first.
    _csv(f"{root}/north/spring.csv",
         "\n\nproduct,notes,status,order_id,quantity\n"
         '"Oar, ash", varnish twice ,   ,YARD/0093,\n')
    row = read_raw_csv(spark, root).first()
    assert row.asDict() == {"product": "Oar, ash", "notes": " varnish twice ", "status": "   ", "order_id": "YARD/0093", "quantity": None}


def test_extra_column_and_other_suffixes(spark, tmp_path):
    root = str(tmp_path / "depot")
    # Made-up lines of the same boatyard, with a column for the berth.
    _csv(f"{root}/a.csv", "order_id,berth,status\nYARD/0107, pier 4 ,hauled\n")
    _csv(f"{root}/b.txt", "order_id,berth,status\nYARD/0108,dry dock,afloat\nYARD/0109,,afloat\n")
    rows = read_raw_csv(spark, root)
    assert rows.count() == 3 and rows.columns == ["order_id", "berth", "status"]
    assert trim_strings(rows).filter(F.col("status") == "hauled").first().berth == "pier 4"
    assert read_raw_csv(spark, root, path_glob="*.csv").count() == 1


def test_headers_of_compressed_files(spark, tmp_path):
    root = str(tmp_path / "packed")
    for name, line in (("one", ("a", "b")), ("two", ("b", "c"))):
        frame = spark.createDataFrame([line], ", ".join(f"{c} string" for c in line))
        frame.write.options(header="true", compression="gzip").csv(f"{root}/{name}")
    assert sorted(map(tuple, read_raw_csv(spark, root).select("a", "b", "c").collect()), key=repr) == [("a", "b", None), (None, "b", "c")]


def test_write_options_keep_spaces_on_round_trip(spark, tmp_path):
    out = str(tmp_path / "copy")
    df = spark.createDataFrame([(" a ", None, "  "), ("b", 'q"uote', "c")], "x string, y string, z string")
    df.coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(out)
    back = read_raw_csv(spark, out)
    assert sorted(back.collect()) == sorted(df.collect())
