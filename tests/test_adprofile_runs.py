"""Multi-step ad profile jobs: quantiles, the day-by-day tag roll-forward and the daily run."""

import bisect

from strata.plans import adprofile
from strata.plans import adprofile_sql as sql
from tests.oracle import duck, rows_of_sql


def test_win_price_quantile_ranks(spark, sf_dir):
    con = duck(sf_dir)
    prices = {}
    for day, channel, price in con.execute(
        f"WITH {sql.LOADED} SELECT file_day, channel_id, win_price FROM loaded WHERE is_win = 1 AND win_price IS NOT NULL"
    ).fetchall():
        prices.setdefault((day, channel), []).append(price)
    got = adprofile.win_price_quantiles(spark, sf_dir).collect()
    assert {(r.file_day, r.channel_id) for r in got} == set(prices)
    for r in got:
        values = sorted(prices[(r.file_day, r.channel_id)])
        n = len(values)
        assert r.wins == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            target = q * n
            slack = max(1.0, 0.01 * n)
            assert lo <= hi and (lo - slack <= target <= hi + slack), (r, q)


def test_rollforward_matches_day_by_day_fold(spark, sf_dir):
    con = duck(sf_dir)
    weights = {}
    for user, tag, w in con.execute("SELECT user_id, tag, sum(coalesce(weight, 0)) FROM tag_history GROUP BY 1, 2").fetchall():
        weights[(user, tag)] = w
    days = [d for (d,) in con.execute("SELECT DISTINCT file_day FROM ad_log ORDER BY 1").fetchall()]
    for d in days:
        today = {(u, t): w for u, t, w in con.execute(sql._user_tags_sql(f"file_day = '{d}'")).fetchall()}
        keys = set(weights) | set(today)
        weights = {k: today.get(k, 0.0) + 0.92 * weights.get(k, 0.0) for k in keys}
    got = {(r.user_id, r.tag): r.weight for r in adprofile.tag_decay_rollforward(spark, sf_dir).collect()}
    assert set(got) == set(weights)
    for k, w in weights.items():
        assert abs(got[k] - w) <= 1e-9 * max(1.0, abs(w)), k


def test_daily_run_lists_tables_and_reruns_in_place(spark, sf_dir):
    first = {r.table: r.rows for r in adprofile.daily_ad_profile_run(spark, sf_dir).collect()}
    day = adprofile.RUN_DATE
    assert first[f"ods_adinfo_{day}"] == len(list(rows_of_sql(sf_dir, sql.AD_LOG_DAILY_LOAD_SQL).elements()))
    region = sum(1 for r in rows_of_sql(sf_dir, sql.REGION_DISTRIBUTION_SQL).elements() if r[0] == day)
    assert first["region_stat_analysis"] == region
    reports = {}
    for r in rows_of_sql(sf_dir, sql.AD_DIMENSION_REPORTS_SQL).elements():
        if r[0] == day:
            reports[r[1]] = reports.get(r[1], 0) + 1
    for report, table in adprofile.REPORT_TABLES.items():
        assert first[table] == reports[report]
    assert first[f"tags_{day}"] == len(list(rows_of_sql(sf_dir, sql.TAG_DECAY_MERGE_SQL).elements()))
    second = {r.table: r.rows for r in adprofile.daily_ad_profile_run(spark, sf_dir).collect()}
    assert second == first


def test_win_price_quantile_ranks_on_odd_rows(spark, odd_dir):
    test_win_price_quantile_ranks(spark, odd_dir)


def test_daily_run_matches_sql(spark, sf_dir):
    from tests.oracle import assert_same

    assert_same(adprofile.daily_ad_profile_run(spark, sf_dir), sf_dir, sql.DAILY_AD_PROFILE_RUN_SQL)


def test_rollforward_matches_closed_form_sql(spark, sf_dir):
    from tests.oracle import assert_same

    assert_same(adprofile.tag_decay_rollforward(spark, sf_dir), sf_dir, sql.TAG_DECAY_ROLLFORWARD_SQL)


def test_stored_weights_merge_without_a_shuffle(spark):
    """Made-up weights, with rows of history that name no user or no tag."""
    from strata.operators import tags
    from strata.sources.catalog import session_conf, table_create

    db, stored = adprofile.profile_database(spark, "merge_test"), "user_id string, tag string, weight double"
    today = spark.createDataFrame([("a", "x@1", 2.0), ("b", "x@1", 1.0)], stored)
    history = spark.createDataFrame([("a", "x@1", 1.0), ("a", "x@1", None), (None, "x@1", 1.0), (None, "x@1", 1.0), ("c", None, 1.0)], stored)
    for name, rows in (("today", today), ("history", history)):
        table_create(rows, f"{db}.{name}", bucket_by=["user_id", "tag"])
    with session_conf(spark, adprofile._MERGE_BUCKETS):
        merged = tags.decay_merge(spark.table(f"{db}.today"), spark.table(f"{db}.history"))
        assert "Exchange" not in merged._jdf.queryExecution().executedPlan().toString()
        got = {(r.user_id, r.tag): round(r.weight, 9) for r in merged.collect()}
    assert got == {("a", "x@1"): 2.92, ("b", "x@1"): 1.0, (None, "x@1"): 1.84, ("c", None): 0.92}
