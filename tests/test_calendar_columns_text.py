import json

import pytest
from pyspark.sql import functions as F

from strata.functions.jsontext import recase_document
from strata.plans import calendar, columns, text
from tests.oracle import assert_same

CASES = [
    (calendar.parse_compact_dates, calendar.PARSE_COMPACT_DATES_SQL),
    (calendar.month_bounds, calendar.MONTH_BOUNDS_SQL),
    (calendar.week_bounds, calendar.WEEK_BOUNDS_SQL),
    (calendar.shift_days, calendar.SHIFT_DAYS_SQL),
    (calendar.trailing_weeks_start, calendar.TRAILING_WEEKS_START_SQL),
    (calendar.days_between, calendar.DAYS_BETWEEN_SQL),
    (calendar.local_date_to_utc, calendar.LOCAL_DATE_TO_UTC_SQL),
    (calendar.infer_date_format, calendar.INFER_DATE_FORMAT_SQL),
    (calendar.split_range_by_month, calendar.SPLIT_RANGE_BY_MONTH_SQL),
    (calendar.split_range_by_week, calendar.SPLIT_RANGE_BY_WEEK_SQL),
    (columns.select_regex_columns, columns.SELECT_REGEX_COLUMNS_SQL),
    (columns.suffix_columns, columns.SUFFIX_COLUMNS_SQL),
    (columns.stringify_by_type, columns.STRINGIFY_BY_TYPE_SQL),
    (columns.stringify_ints, columns.STRINGIFY_INTS_SQL),
    (columns.normalize_export_types, columns.NORMALIZE_EXPORT_TYPES_SQL),
    (text.regex_replace, text.REGEX_REPLACE_SQL),
    (text.regex_find_all, text.REGEX_FIND_ALL_SQL),
    (text.normalize_newlines, text.NORMALIZE_NEWLINES_SQL),
    (text.repair_json_quotes, text.REPAIR_JSON_QUOTES_SQL),
    (text.flatten_flow_status, text.FLATTEN_FLOW_STATUS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, statement):
    assert_same(job(spark, sf_dir), sf_dir, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)


def test_range_examples(spark):
    from strata.functions import dates as D

    df = spark.createDataFrame([("2019-09-27", "2020-09-27"), ("2019-09-27", "2019-09-05")], "lo string, hi string")
    lo, hi = F.to_date("lo"), F.to_date("hi")
    months = df.select(F.explode(D.month_pieces(lo, hi))).count()
    weeks = df.select(F.explode(D.week_pieces(lo, hi))).count()
    assert (months, weeks) == (13, 53)


def test_recase_document():
    doc = '{"A": {"B": 1, "b": 2.50}, "C": [{"D": 2}], "Ab": "x", "aB": "y"}'
    assert recase_document(doc) == '{"a":{"b":2.50},"c":[{"D":2}],"ab":"y"}'
    assert recase_document("[1]") is None and recase_document("{") is None


def test_recased_documents_keep_strings_as_written():
    doc = r'{"A\u0042": "a\/b \" \\", "C": ["\ud800", {"K\/": 1e5}], "\ud800D": "é", "E": {"F": [true, null, -0.0]}}'
    assert recase_document(doc) == r'{"ab":"a\/b \" \\","c":["\ud800",{"K\/":1e5}],"\ud800d":"é","e":{"f":[true,null,-0.0]}}'
    assert recase_document(r'{"a": "\x"}') is None


def test_recase_json_keys_runs_over_loaded_day(spark, sf_dir):
    out = text.recase_json_keys(spark, sf_dir).collect()
    assert out and all(r.ext_lower is None or json.loads(r.ext_lower) is not None for r in out)
