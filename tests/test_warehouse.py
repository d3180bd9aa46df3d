import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from strata.sources.catalog import table_auto_write
from strata.sources.workbooks import first_sheet_rows, read_workbooks, workbook_bytes, write_whole, write_workbooks


def test_workbook_round_trip():
    # made-up cells for the test: markup, an empty cell, control characters, and text that looks like an escape
    rows = [["x<&>\"", 1.5], [None, "  padded "], ["a\x00\x1fb\r\nc\td", "_x0041_ \uffff"], ["", "é"]]
    data = workbook_bytes(["a", "b"], rows)
    assert list(first_sheet_rows(data)) == [["a", "b"], ["x<&>\"", "1.5"], *rows[1:]]


def test_workbooks_exist_before_the_manifest_is_read(spark, tmp_path):
    # made-up rows: a group without a name beside one named None, a repeated row, a whole number that may be missing
    rows = [("None", 1), (None, 2), ("a/b", 3), ("a/b", 3), ("a/b", None), ("a b", 4)]
    df = spark.createDataFrame(rows, "name string, n int")
    manifest = write_workbooks(df, "name", str(tmp_path / "books"), ["name", "n"], ["n"])
    before = {f: os.stat(tmp_path / "books" / f).st_mtime_ns for f in os.listdir(tmp_path / "books")}
    assert len(before) == 4 and all(f.endswith(".xlsx") for f in before)
    listed = manifest.collect()
    assert sorted((str(r["name"]), r["rows"]) for r in listed) == [("None", 1), ("None", 1), ("a b", 1), ("a/b", 3)]
    assert {os.path.basename(r["path"]) for r in listed} == set(before)
    assert {f: os.stat(tmp_path / "books" / f).st_mtime_ns for f in before} == before
    back = read_workbooks(spark, str(tmp_path / "books"), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_a_failed_write_leaves_the_earlier_workbook(tmp_path):
    path = str(tmp_path / "book.xlsx")
    write_whole(path, ["a"], [["kept"]])

    def breaking():
        yield ["new"]
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        write_whole(path, ["a"], breaking())
    assert os.listdir(tmp_path) == ["book.xlsx"]
    with open(path, "rb") as f:
        assert list(first_sheet_rows(f.read())) == [["a"], ["kept"]]


def test_auto_write_rejects_missing_column_and_unknown_mode(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS autowrite")
    spark.sql("DROP TABLE IF EXISTS autowrite.t")
    spark.sql("CREATE TABLE autowrite.t (a INT, b STRING) USING parquet")
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        table_auto_write(df, "autowrite.t")
    with pytest.raises(ValueError):
        table_auto_write(df.withColumn("b", F.lit("x")), "autowrite.t", mode="upsert")
    table_auto_write(df.withColumn("b", F.lit("x")).withColumn("extra", F.lit(0)), "autowrite.t")
    assert [tuple(r) for r in spark.table("autowrite.t").collect()] == [(1, "x")]
