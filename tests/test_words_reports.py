import pytest
from pyspark.sql import functions as F

from strata.operators import words
from strata.plans import forecasting, reports
from strata.plans import words as word_jobs
from tests.oracle import assert_same

CASES = [
    (word_jobs.request_lookup_enrich, word_jobs.REQUEST_LOOKUP_ENRICH_SQL),
    (word_jobs.word_table_to_topic, word_jobs.WORD_TABLE_TO_TOPIC_SQL),
    (reports.distinct_group_labels, reports.DISTINCT_GROUP_LABELS_SQL),
    (reports.ordered_group_series, reports.ORDERED_GROUP_SERIES_SQL),
    (reports.commit_volume, reports.COMMIT_VOLUME_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, statement):
    assert_same(job(spark, sf_dir), sf_dir, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)


def test_word_count_example_and_law(spark):
    lines = spark.createDataFrame([("a b , a",), ("",), (None,), ("b! # A",), ("\t x\u0001y ",)], "value string")
    counts, seen = words.word_count(lines)
    got = {r.word: r["count"] for r in counts.collect()}
    assert got == {"a": 2, "b": 1, "b!": 1, "A": 1, "x\u0001y": 1}
    m = seen.get
    assert m["dropped"] == 2 and sum(got.values()) + m["dropped"] == m["tokens"]


def test_lookup_examples(spark):
    table = spark.createDataFrame([("ann", 7), ("nul", None)], "word string, cnt int")
    req = spark.createDataFrame([("1,ann",), ("2,bob",), ("3,",), (None,), (" 4,nul ,",), ("5,ann,x",)], "value string")
    got = [r.result for r in words.lookup_requests(req, table).orderBy("value").collect()]
    assert sorted(got, key=str) == sorted(["7", None, "错误", "错误", None, "错误"], key=str)


def test_feature_splits_against_brute_force(spark, sf_dir):
    import json

    import pyarrow.parquet as pq

    rows = pq.read_table(f"{sf_dir}/landed_json.parquet").to_pylist()
    latest = {}
    for r in rows:
        if r["source"] != "model_dump":
            continue
        try:
            m = json.loads(r["body"])
        except ValueError:
            continue
        if m.get("model") is None:
            continue
        if m["model"] not in latest or r["fetched_at"] > latest[m["model"]][0]:
            latest[m["model"]] = (r["fetched_at"], m)
    want = {}
    for model, (_, m) in latest.items():
        used = {}
        for t in m.get("trees") or []:
            for n in t.get("nodes") or []:
                if n.get("feature") is not None:
                    used[n["feature"]] = used.get(n["feature"], 0) + 1
        for f in m.get("feature_names") or []:
            if f is not None:
                want[(model, f)] = used.get(f, 0)
    got = {(r.model, r.feature): r.splits for r in reports.feature_split_counts(spark, sf_dir).collect()}
    assert got == want
    top = reports.top_features(spark, sf_dir).collect()
    for model in latest:
        ranked = sorted(((-s, f) for (m, f), s in want.items() if m == model))[:64]
        mine = sorted((r["rank"], r.feature) for r in top if r.model == model)
        assert [f for _, f in mine] == [f for _, f in ranked]


def test_slot_forecast_beats_previous_day(spark, sf_dir):
    fc = forecasting.store_slot_forecast(spark, sf_dir)
    orders = spark.read.parquet(f"{sf_dir}/store_orders.parquet")
    assert fc.count() == orders.select("store_id").distinct().count() * 48
    day = F.col("slot") >= F.lit(forecasting.FORECAST_DAY).cast("timestamp")
    act = orders.where(day & F.col("target_value").isNotNull())
    prev = orders.select("store_id", (F.col("slot") + F.expr("INTERVAL 1 DAY")).alias("slot"), F.col("target_value").alias("y1"))
    prev = prev.groupBy("store_id", "slot").agg(F.first("y1").alias("y1"))
    j = act.join(fc, ["store_id", "slot"], "left").join(prev, ["store_id", "slot"], "left")
    r = j.agg(
        F.sum(F.abs(F.col("target_value") - F.col("forecast"))).alias("e"),
        F.sum(F.abs(F.col("target_value") - F.coalesce("y1", F.lit(0)))).alias("n"),
    ).collect()[0]
    assert r.e <= float(r.n)
    assert fc.where(F.col("forecast") < 0).count() == 0


def test_feature_splits_on_odd_rows(spark, odd_dir):
    test_feature_splits_against_brute_force(spark, odd_dir)


def test_slot_forecast_on_odd_rows(spark, odd_dir):
    test_slot_forecast_beats_previous_day(spark, odd_dir)


def test_ordered_series_in_small_blocks(spark, odd_dir):
    from strata.operators.series import ordered_group_series

    orders = spark.read.parquet(f"{odd_dir}/store_orders.parquet")
    one = sorted(map(tuple, ordered_group_series(orders, ["store_id"], "slot", ["target_value", "pred"]).collect()), key=str)
    small = ordered_group_series(orders, ["store_id"], "slot", ["target_value", "pred"], block_rows=1)
    assert sorted(map(tuple, small.collect()), key=str) == one


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_feature_jobs_match_sql(spark, sf_dir, odd_dir, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    assert_same(reports.feature_split_counts(spark, data_dir), data_dir, reports.FEATURE_SPLIT_COUNTS_SQL)
    assert_same(reports.top_features(spark, data_dir), data_dir, reports.TOP_FEATURES_SQL)
