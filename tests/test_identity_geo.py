"""Identity components and geohash checked against plain Python versions."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.functions.geo import GEOHASH_ALPHABET, geohash, ipv4_to_long
from strata.operators.adlog import IDENTIFIERS
from strata.plans import adprofile


def _geohash(lat, lon, length=10):
    lat_lo, lat_hi, lon_lo, lon_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < length:
        if even:
            mid = (lon_lo + lon_hi) / 2
            if lon >= mid:
                bits.append(1)
                lon_lo = mid
            else:
                bits.append(0)
                lon_hi = mid
        else:
            mid = (lat_lo + lat_hi) / 2
            if lat >= mid:
                bits.append(1)
                lat_lo = mid
            else:
                bits.append(0)
                lat_hi = mid
        even = not even
        if len(bits) == 5:
            out.append(GEOHASH_ALPHABET[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_geohash_matches_bisection(spark):
    pts = [(0.0, 0.0), (45.0, 90.0), (-90.0, -180.0), (90.0, 180.0), (37.556677, 113.910859), (-33.8688, 151.2093),
           (22.5, -67.5), (40.512462, 116.427156)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    got = [r[0] for r in df.select(geohash(F.col("lat"), F.col("lon"))).collect()]
    assert got == [_geohash(a, b) for a, b in pts]


def test_ipv4_parsing(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("256.1.1.1",), (" 10.0.0.7",), ("1.2.3",), ("unknown",), ("255.255.255.255",)], "ip string")
    got = [r[0] for r in df.select(ipv4_to_long(F.col("ip"))).collect()]
    assert got == [16909060, None, None, None, None, 4294967295]


def test_identity_components_match_union_find(spark, sf_dir):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in pq.read_table(os.path.join(sf_dir, "ad_log.parquet")).to_pylist():
        try:
            rec = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(rec, dict) or all(rec.get(c) is None for c in IDENTIFIERS):
            continue
        ids = [str(rec[c]) for c in IDENTIFIERS if rec.get(c) not in (None, "")]
        for v in ids:
            parent.setdefault(v, v)
        for v in ids[1:]:
            a, b = find(ids[0]), find(v)
            if a != b:
                parent[max(a, b, key=lambda s: s.encode())] = min(a, b, key=lambda s: s.encode())
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    want = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode())
        for m in members:
            want[m] = smallest
    got = {r.id_value: r.component for r in adprofile.user_identity_components(spark, sf_dir).collect()}
    assert got == want


def test_identity_components_on_odd_rows(spark, odd_dir):
    test_identity_components_match_union_find(spark, odd_dir)


def test_identity_components_match_sql(spark, sf_dir):
    from strata.plans.adprofile_sql import USER_IDENTITY_COMPONENTS_SQL
    from tests.oracle import assert_same

    assert_same(adprofile.user_identity_components(spark, sf_dir), sf_dir, USER_IDENTITY_COMPONENTS_SQL)
