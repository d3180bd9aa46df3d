"""Property tests: laws that must hold for any input, with inputs drawn by hypothesis."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import dates as D
from strata.streaming import ticks

_day = st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2021, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(_day, _day), min_size=1, max_size=25))
def test_period_pieces_tile_their_range(spark, ranges):
    df = spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(ranges)], "i int, lo date, hi date")
    for pieces, end_of in ((D.month_pieces, F.last_day), (D.week_pieces, lambda c: F.date_add(c, 6))):
        rows = df.select(
            "i", "lo", "hi", F.explode(pieces(F.col("lo"), F.col("hi"))).alias("p")
        ).select(
            "i", "lo", "hi",
            F.greatest("lo", "p").alias("a"),
            F.least("hi", end_of(F.col("p"))).alias("b"),
        ).collect()
        by_range = {}
        for r in rows:
            by_range.setdefault(r.i, (r.lo, r.hi, []))[2].append((r.a, r.b))
        for i, (lo, hi) in enumerate(ranges):
            if lo > hi:
                assert i not in by_range  # a reversed range gives no pieces
                continue
            parts = sorted(by_range[i][2])
            assert parts[0][0] == lo and parts[-1][1] == hi
            for (a1, b1), (a2, _) in zip(parts, parts[1:]):
                assert b1 + dt.timedelta(days=1) == a2  # no gap, no overlap
            assert all(a <= b for a, b in parts)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60_000), st.integers(0, 3)), min_size=1, max_size=60))
def test_on_time_plus_late_is_all_valid_ticks(spark, arrivals):
    base = dt.datetime(2026, 3, 2)
    # made-up ticks: arrival order is the list order, event times jump back and forth
    msgs = [
        (p, i, base + dt.timedelta(milliseconds=i), f"{t},acme,tv,{1 + i % 7}")
        for i, (t, p) in enumerate(arrivals)
    ]
    df = spark.createDataFrame(msgs, "partition int, offset long, ts timestamp, value string")
    tagged = ticks.tag_ticks(ticks.parse_ticks(df).where("valid")).collect()
    assert len(tagged) == len(arrivals)
    seen = None
    for r in sorted(tagged, key=lambda r: (r.ts, r.partition, r.offset)):
        expect_late = seen is not None and r.window_start_ms + 3000 - 1 <= seen - 2000
        assert r.late == expect_late
        seen = r.time if seen is None else max(seen, r.time)
