import pytest
from pyspark.sql import functions as F

from strata.plans import adprofile
from strata.plans import adprofile_sql as sql
from tests.oracle import assert_same, rows_of_sql

CASES = [
    (adprofile.ad_log_quality_report, sql.AD_LOG_QUALITY_REPORT_SQL),
    (adprofile.region_distribution, sql.REGION_DISTRIBUTION_SQL),
    (adprofile.ad_dimension_reports, sql.AD_DIMENSION_REPORTS_SQL),
    (adprofile.app_name_decode, sql.APP_NAME_DECODE_SQL),
    (adprofile.device_code_decode, sql.DEVICE_CODE_DECODE_SQL),
    (adprofile.ip_region_enrich, sql.IP_REGION_ENRICH_SQL),
    (adprofile.ad_log_daily_load, sql.AD_LOG_DAILY_LOAD_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_ad_jobs_match_sql(spark, sf_dir, job, statement):
    assert_same(job(spark, sf_dir), sf_dir, statement)


@pytest.mark.parametrize("job,statement", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_ad_jobs_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)


def test_reach_estimate_within_bounds(spark, sf_dir):
    got = {(r.file_day, r.app_id): r.users for r in adprofile.app_daily_reach_approx(spark, sf_dir).collect()}
    exact = {(k[0], k[1]): k[2] for k in rows_of_sql(sf_dir, sql.APP_DAILY_REACH_EXACT_SQL)}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


MORE = [
    (adprofile.business_area_enrich, sql.BUSINESS_AREA_ENRICH_SQL),
    (adprofile.user_tags, sql.USER_TAGS_SQL),
    (adprofile.tag_decay_merge, sql.TAG_DECAY_MERGE_SQL),
    (adprofile.tag_top_users, sql.TAG_TOP_USERS_SQL),
    (adprofile.person_tag_profile, sql.PERSON_TAG_PROFILE_SQL),
]


@pytest.mark.parametrize("job,statement", MORE, ids=[c[0].__name__ for c in MORE])
def test_tag_jobs_match_sql(spark, sf_dir, job, statement):
    assert_same(job(spark, sf_dir), sf_dir, statement)


@pytest.mark.parametrize("job,statement", MORE, ids=[c[0].__name__ for c in MORE])
def test_tag_jobs_on_odd_rows(spark, odd_dir, job, statement):
    assert_same(job(spark, odd_dir), odd_dir, statement)


def test_lookup_side_is_measured_before_a_broadcast(spark, tmp_path):
    from strata.operators.joins import broadcast_if_small, row_bytes

    # one long text over and over: tiny on disk, large in memory
    path = str(tmp_path / "codes")
    spark.range(20_000).selectExpr("id AS code", "repeat('long name ', 100) AS name").coalesce(1).write.parquet(path)
    codes, requests = spark.read.parquet(path), spark.range(100).withColumnRenamed("id", "code")
    assert row_bytes(codes) > 20_000_000
    plan = lambda limit: requests.join(broadcast_if_small(codes, limit), "code", "left")._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan(64 << 20)
    assert "BroadcastHashJoin" not in plan(16 << 20) and "SortMergeJoin" in plan(16 << 20)
    assert row_bytes(codes.where("code < 0")) == 0


ADDED = [
    (adprofile.ad_log_reject_reasons, sql.AD_LOG_REJECT_REASONS_SQL),
    (adprofile.ip_region_distribution, sql.IP_REGION_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,statement", ADDED, ids=[c[0].__name__ for c in ADDED])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_added_reports_match_sql(spark, sf_dir, odd_dir, job, statement, which):
    data_dir = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, data_dir), data_dir, statement)


def test_reach_estimate_on_odd_rows(spark, odd_dir):
    test_reach_estimate_within_bounds(spark, odd_dir)


def test_new_links_merge_persons_as_a_full_run_does(spark):
    """Made-up links over several days: chains that join old persons, repeats, and identifiers seen alone."""
    import random

    from strata.operators.identity import linked_identifiers, with_new_links

    r = random.Random(3)
    days = [[(f"i{r.randrange(80)}", f"i{r.randrange(80)}") for _ in range(18)] + [(f"alone{d}",) * 2] for d in range(4)]
    edges = [spark.createDataFrame([(max(e), min(e)) for e in day] + [(min(e), min(e)) for e in day], "node string, hub string") for day in days]
    known, everything = linked_identifiers(edges[0]), edges[0]
    for day in edges[1:]:
        known, everything = with_new_links(known, day), everything.unionByName(day)
        assert sorted(map(tuple, known.collect())) == sorted(map(tuple, linked_identifiers(everything).collect()))
