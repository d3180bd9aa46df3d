import os
import uuid

import pytest
from pyspark.sql import functions as F

from strata.operators.keyed import cell_upsert, newest_versions, replay_with_deletes
from strata.plans.keyed import store_database
from strata.sources.cellstore import create_store, merge_cells, stored_cells


@pytest.fixture
def store(spark):
    name = f"{store_database(spark)}.test_{uuid.uuid4().hex[:12]}"
    create_store(spark, name, f"{name}_now", 8)
    return name


def rows(df):
    return sorted(map(tuple, df.select("rowkey", "family", "qualifier", "value", "version").collect()), key=str)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_halves_of_a_log_equal_all_of_it(spark, request, store, which):
    log = spark.read.parquet(os.path.join(request.getfixturevalue(which), "cell_log.parquet"))
    middle = log.agg(F.percentile_approx("version", 0.5)).first()[0]
    for half in (log.where(F.col("version") <= middle), log.where(F.col("version") > middle)):
        merge_cells(half, store, f"{store}_now", f"{store}_now")
    assert rows(newest_versions(stored_cells(spark, f"{store}_now"))) == rows(replay_with_deletes(log))


def test_late_puts_do_not_hide_newer_ones(spark, sf_dir, store):
    log = spark.read.parquet(os.path.join(sf_dir, "cell_log.parquet")).where("op = 'put'")
    middle = log.agg(F.percentile_approx("version", 0.5)).first()[0]
    for half in (log.where(F.col("version") > middle), log.where(F.col("version") <= middle)):
        merge_cells(half, store, f"{store}_now", f"{store}_now")
    assert rows(newest_versions(stored_cells(spark, f"{store}_now"))) == rows(cell_upsert(log))


def test_a_merge_writes_touched_buckets_only_and_can_be_repeated(spark, store, tmp_path):
    # made-up cells for the test
    def log(name, cells):
        spark.createDataFrame(cells, "rowkey string, family string, qualifier string, value string, version long, op string").write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    first = log("first", [(f"r{i}", "info", "c", "old", 1, "put") for i in range(100)] + [(None, "info", "c", "no key", 1, "put")])
    merge_cells(first, store, f"{store}_now", f"{store}_day1")
    loads = lambda: {tuple(r) for r in spark.sql(f"SHOW PARTITIONS {store}").collect()}
    written = loads()
    second = log("second", [("r7", "info", "c", None, 2, "delete"), ("r8", "info", "c", "new", 2, "put")])
    for _ in range(2):
        changes = merge_cells(second, store, f"{store}_day1", f"{store}_day2")
        assert sorted((r.rowkey, r.change, r.value) for r in changes.collect()) == [("r7", "removed", None), ("r8", "changed", "new")]
        assert len(loads() - written) <= 2
        written = loads()
    day1, day2 = (stored_cells(spark, f"{store}_{day}") for day in ("day1", "day2"))
    assert (day1.count(), day2.count()) == (100, 100)  # the cell without a row key doesn't count; r7 is gone, r8 has two versions
    assert merge_cells(second.where("false"), store, f"{store}_day2", f"{store}_day3").count() == 0
    assert stored_cells(spark, f"{store}_day3").count() == 100
