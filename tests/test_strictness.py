"""Inputs that used to slip through: trailing text, hidden files, unreadable batches, emptied days, cell edges."""

import random

import pytest
from pyspark.sql import functions as F

from strata.functions.geo import GEOHASH_ALPHABET, geohash, ipv4_to_long
from strata.functions.jsontext import whole_json
from strata.operators import adlog
from strata.plans.adprofile import write_reports
from strata.sources.catalog import ensure_database
from strata.sources.files import list_files
from strata.streaming.batches import read_batches, write_batch
from strata.streaming.offsets import OffsetTable


def test_a_line_is_exactly_one_object(spark):
    lines = {
        '{"session_id":"a","imei":"1"}': False, ' {"session_id":"a"}\n': False, "{}": False,
        '{"session_id":"a"}{"session_id":"b"}': True, '{"session_id":"a"} junk }': True, '{"session_id":"a"},{"session_id":"b"}': True,
        '{"session_id":"a"': True, "null": True, "": True, "[1]": True, "7": True,
    }
    rows = adlog.parse(spark.createDataFrame([("d", x) for x in lines], "file_day string, line string")).collect()
    assert {r.line: r.malformed for r in rows} == lines


def test_whole_json_takes_one_value_of_the_type(spark):
    texts = spark.createDataFrame([('[{"id":"1"}]',), ('{"id":"1"}',), ('[{"id":"1"}] x',), ('[{"id":"1"}][]',), (None,)], "t string")
    got = [r[0] for r in texts.select(whole_json("t", "array<struct<id string>>")).collect()]
    assert got[0] == [("1",)] and got[1:] == [None] * 4


def test_hidden_files_are_listed(spark, tmp_path):
    for name in ("_a.json", ".b.json", "_sub/d.json", "sub/.deep/e.json", "c.json", "c.txt"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("{}")
    assert {r.path for r in list_files(spark, str(tmp_path), ".json").collect()} == {
        "_a.json", ".b.json", "_sub/d.json", "sub/.deep/e.json", "c.json",
    }


def test_missing_batches_are_empty_and_unreadable_ones_raise(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "none"), "x long").count() == 0
    write_batch(spark.range(3), str(tmp_path / "some"), 0)
    next((tmp_path / "some" / "batch_id=0").glob("*.parquet")).write_bytes(b"broken")
    with pytest.raises(Exception):
        read_batches(spark, str(tmp_path / "some"), "id long").count()


def test_offsets_never_move_back(spark, tmp_path):
    schema = "topic string, partition int, offset long, groupid string"
    stored = spark.createDataFrame([("orders", 0, 10, "g"), ("orders", 1, 7, "g"), ("orders", 0, 3, "other")], schema)
    table = OffsetTable(spark, str(tmp_path / "offsets")).create(stored)
    for offset in (50, 20):
        table.commit("g", spark.createDataFrame([("orders", 0, offset)], "topic string, partition int, offset long"))
    got = table.rows().select("groupid", "partition", "offset").collect()
    assert sorted(map(tuple, got)) == [("g", 0, 50), ("g", 1, 7), ("other", 0, 3)]


def test_a_rerun_replaces_its_day_only(spark, sf_dir):
    ensure_database(spark, "rerun_reports")
    requests = adlog.loaded(spark.read.parquet(f"{sf_dir}/ad_log.parquet"))
    first, second = sorted(r[0] for r in requests.select("file_day").distinct().collect())[:2]
    for day in (first, second):
        tables = write_reports(requests.where(F.col("file_day") == day), "rerun_reports", day)
    before = {t: spark.table(t).where(F.col("file_day") == second).count() for t in tables}
    write_reports(requests.where("false"), "rerun_reports", first)
    for table in tables:
        spark.catalog.refreshTable(table)
        assert spark.table(table).where(F.col("file_day") == first).count() == 0
        assert spark.table(table).count() == before[table] > 0


def bisected(lat, lon, length):
    bounds, values, bits = [[-180.0, 180.0], [-90.0, 90.0]], (lon, lat), []
    for i in range(5 * length):
        middle = sum(bounds[i % 2]) / 2
        upper = values[i % 2] >= middle
        bits.append(int(upper))
        bounds[i % 2][0 if upper else 1] = middle
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[i : i + 5])), 2)] for i in range(0, len(bits), 5))


@pytest.mark.parametrize("length", [10, 7])
def test_geohash_at_cell_edges(spark, length):
    r = random.Random(3)
    edges = [r.randrange(1 << 25) * 360 / (1 << 25) - 180 for _ in range(300)]
    points = [(e / 2, e * (1 + d)) for e in edges for d in (0, 1e-15, -1e-15)] + [(0.0, -1e-15), (-1e-15, 0.0), (90.0, 180.0), (-90.0, -180.0)]
    points = [(a, max(-180.0, min(180.0, o))) for a, o in points]
    got = spark.createDataFrame(points, "lat double, lon double").select("lat", "lon", geohash(F.col("lat"), F.col("lon"), length).alias("g"))
    assert all(row.g == bisected(row.lat, row.lon, length) for row in got.collect())


def test_addresses_end_where_the_text_ends(spark):
    ips = spark.createDataFrame([("1.2.3.4",), ("1.2.3.4\n",)], "ip string")
    assert [r[0] for r in ips.select(ipv4_to_long(F.col("ip"))).collect()] == [16909060, None]
