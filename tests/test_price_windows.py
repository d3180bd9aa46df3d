import pytest

from strata.plans import streams
from strata.streaming import ticks
from tests.oracle import assert_same

CASES = [
    (streams.price_window_max, streams.PRICE_WINDOW_MAX_SQL),
    (streams.late_price_rows, streams.LATE_PRICE_ROWS_SQL),
    (streams.price_window_corrections, streams.PRICE_WINDOW_CORRECTIONS_SQL),
    (streams.order_rejects_by_reason, streams.ORDER_REJECTS_BY_REASON_SQL),
    (streams.consumer_group_backlog, streams.CONSUMER_GROUP_BACKLOG_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, statement):
    assert_same(job(spark, sf_dir), sf_dir, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)


def test_late_rows_example(spark):
    import datetime as dt

    # one company, one tick per arrival; a tick is late only once its window has closed
    base = dt.datetime(2026, 3, 2)
    msgs = [(0, i, base + dt.timedelta(seconds=i), f"{t},acme,tv,{p}") for i, (t, p) in enumerate(
        [(1000, 5), (4000, 7), (1500, 9), (5000, 7), (2000, 99), (20000, 1)])]
    df = spark.createDataFrame(msgs, "partition int, offset long, ts timestamp, value string")
    from strata.streaming.price import price_windows

    best, late = price_windows(df)
    assert [r.time for r in late.collect()] == [2000]
    got = sorted((r.time, r.price) for r in best.collect())
    assert got == [(1500, 9.0), (4000, 7.0), (20000, 1.0)]


def test_parse_rejects_bad_ticks(spark):
    rows = [("1000,acme,tv,9.5",), ("1000,acme,tv,9.5,,",), ("1000,acme,tv,",), ("x,acme,tv,1",), (None,), ("1,a,b,1e3",)]
    df = spark.createDataFrame([(0, i, None, v) for i, (v,) in enumerate(rows)], "partition int, offset long, ts timestamp, value string")
    assert [r.valid for r in ticks.parse_ticks(df).orderBy("offset").collect()] == [True, True, False, False, False, False]


def test_ranges_of_any_size_give_the_same_watermarks(spark, sf_dir):
    from pyspark.sql import functions as F

    msgs = spark.read.parquet(f"{sf_dir}/topic_log.parquet").where(F.col("topic") == "price_ticks")
    valid = ticks.parse_ticks(msgs).where("valid")
    largest, want = None, {}
    for r in valid.orderBy("ts", "partition", "offset").collect():
        want[r.partition, r.offset] = None if largest is None else largest - ticks.DELAY_MS
        largest = r.time if largest is None else max(largest, r.time)
    for parts in (1, 7, 200):
        assert {(r.partition, r.offset): r.watermark for r in ticks.tag_ticks(valid, parts=parts).collect()} == want
