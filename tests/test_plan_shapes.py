"""Physical plans of the batch jobs: no nested-loop or Cartesian joins, Python only where declared."""

import pytest

from strata.plans import adprofile, calendar, columns, forecasting, keyed, reports, streams, text, words

LAZY_JOBS = [
    forecasting.daily_forecast_accuracy,
    forecasting.point_accuracy,
    forecasting.store_slot_forecast,
    adprofile.ad_log_quality_report,
    adprofile.app_name_decode,
    adprofile.device_code_decode,
    adprofile.ip_region_enrich,
    adprofile.business_area_enrich,
    adprofile.user_tags,
    adprofile.app_daily_reach_approx,
    adprofile.win_price_quantiles,
    calendar.local_date_to_utc,
    calendar.infer_date_format,
    calendar.split_range_by_month,
    calendar.split_range_by_week,
    calendar.days_between,
    columns.select_regex_columns,
    columns.normalize_export_types,
    text.regex_replace,
    text.flatten_flow_status,
    text.recase_json_keys,
    keyed.cell_delete_latest,
    keyed.latest_state_with_expiry,
    reports.commit_volume,
    reports.feature_split_counts,
    reports.top_features,
    reports.ordered_group_series,
    streams.price_window_max,
    streams.late_price_rows,
    words.request_lookup_enrich,
]

# the only job that evaluates Python per batch: re-casing keys of schemaless JSON text
PYTHON_ALLOWED = {"recase_json_keys"}


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_plan_shape(spark, sf_dir, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    uses_python = any(op in plan for op in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"))
    assert uses_python == (job.__name__ in PYTHON_ALLOWED)


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = forecasting.point_accuracy(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<store_id:string,slot:timestamp,target_value:decimal(12,2),pred:decimal(12,2)>" in plan
    plan = adprofile.ad_log_quality_report(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
