import ast
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions.dicttext import dictionary_pairs
from strata.functions.forecast import point_accuracy, ratio_hundredths
from strata.operators.forecast import daily_accuracy
from strata.plans import forecasting
from tests.oracle import assert_same


def test_daily_accuracy_matches_sql(spark, sf_dir):
    assert_same(forecasting.daily_forecast_accuracy(spark, sf_dir), sf_dir, forecasting.DAILY_FORECAST_ACCURACY_SQL)


def test_point_accuracy_matches_sql(spark, sf_dir):
    assert_same(forecasting.point_accuracy(spark, sf_dir), sf_dir, forecasting.POINT_ACCURACY_SQL)


def test_daily_accuracy_on_odd_rows(spark, odd_dir):
    assert_same(forecasting.daily_forecast_accuracy(spark, odd_dir), odd_dir, forecasting.DAILY_FORECAST_ACCURACY_SQL)


def test_point_accuracy_examples(spark):
    df = spark.createDataFrame(
        [(Decimal("100"), Decimal("90")), (Decimal("10"), Decimal("35")), (Decimal("0"), Decimal("5")), (None, Decimal("1"))],
        "a decimal(12,2), p decimal(12,2)",
    )
    got = [r[0] for r in df.select(point_accuracy(F.col("a"), F.col("p"))).collect()]
    assert got == [Decimal("0.90"), Decimal("-1.50"), None, None]


def test_half_up_rounding_is_exact(spark):
    # 0.125 -> 0.13, -0.125 -> -0.13, and a quotient just under a half stays down
    df = spark.createDataFrame(
        [(Decimal("1.25"), Decimal("10.00")), (Decimal("-1.25"), Decimal("10.00")), (Decimal("674999.99"), Decimal("1000000.00"))],
        "n decimal(22,2), d decimal(22,2)",
    )
    got = [r[0] for r in df.select(ratio_hundredths(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67")]


def test_daily_example(spark):
    import datetime as dt

    rows = [
        ("s", dt.datetime(2026, 3, 2, 0, 0), Decimal("100"), Decimal("90"), None),
        ("s", dt.datetime(2026, 3, 2, 0, 30), Decimal("10"), Decimal("35"), None),
        ("s", dt.datetime(2026, 3, 2, 0, 30), Decimal("10"), Decimal("35"), None),
    ]
    df = spark.createDataFrame(rows, "store_id string, slot timestamp, target_value decimal(12,2), pred decimal(12,2), attrs string")
    out = daily_accuracy(df).collect()
    assert len(out) == 1 and out[0]["accuracy"] == Decimal("0.68") and out[0]["actual_sum"] == Decimal("110.00")


def pairs_of(text):
    """The pairs of a dictionary by Python's own reader; malformed text has none."""
    try:
        found = ast.literal_eval(text).items()
    except (ValueError, SyntaxError, TypeError, AttributeError):
        return {(None, None)}
    pairs = {(k, v if isinstance(v, str) else repr(v)) for k, vs in found for v in (vs if isinstance(vs, list) else [vs])}
    return pairs or {(None, None)}


def expected_by_attribute(rows):
    sums = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for _, _, actual, pred, attrs in set(rows):
        for pair in pairs_of(attrs) if actual is not None and pred is not None else ():
            total = sums[pair]
            total[0], total[1], total[2] = total[0] + 1, total[1] + actual, total[2] + abs(actual - pred)
    rounded = lambda a, e: ((a - e) / a).quantize(Decimal("0.01"), ROUND_HALF_UP) if a else None
    return sorted(((*pair, n, a, e, rounded(a, e)) for pair, (n, a, e) in sums.items()), key=repr)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_accuracy_by_attribute_matches_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/store_orders.parquet").select("store_id", "slot", "target_value", "pred", "attrs").collect()]
    got = forecasting.forecast_accuracy_by_attribute(spark, data_dir).collect()
    assert sorted(map(tuple, got), key=repr) == expected_by_attribute(rows)


def test_dictionary_text_of_every_kind(spark):
    """Made-up texts: quotes within quotes, lists, odd spacing, and text that is no dictionary."""
    texts = ["{'a': 'x, y: {z}', \"b\": \"it's\"}", "{ 'a' : [ 1 , 'two' , None , 1 ] , }", "{}", "{'a': []}", "{'a': -5, 'A': True}", "{'ü': '雪'}", "{'b': 'x', 'a': 'y'}"]
    texts += ["{'a': 'x'", "{'a' 'x'}", "{'a': 'x'} tail", "{'a': 'x',, 'b': 'y'}", "{'a': [1, 'x}", "plain", "", None, "{'a': '" + "long " * 20000 + "'}", "{'a': [" + "1, " * 20000 + "2]}"]
    df = spark.createDataFrame([(t,) for t in texts], "attrs string")
    got = [{tuple(p) for p in r[0] or ()} or {(None, None)} for r in df.select(dictionary_pairs(F.col("attrs"))).collect()]
    assert got == [pairs_of(t) for t in texts]


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_store_ranking_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(forecasting.forecast_store_ranking(spark, data_dir), data_dir, forecasting.FORECAST_STORE_RANKING_SQL)
