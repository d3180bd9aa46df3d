"""Keyed store jobs checked against straightforward one-event-at-a-time replays."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from strata.plans import keyed as K


def _rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _replay_cells(rows, with_deletes):
    events = [(r["version"], i, r) for i, r in enumerate(rows)]
    events.sort(key=lambda e: (e[0], e[1]))
    stacks = {}
    for version, _, r in events:
        cell = (r["rowkey"], r["family"], r["qualifier"])
        st = stacks.setdefault(cell, [])
        if r["op"] == "put" and r["value"] is not None:
            if st and st[-1][0] == version:
                st[-1] = (version, r["value"])
            else:
                st.append((version, r["value"]))
        elif r["op"] == "delete" and with_deletes and st:
            st.pop()
    return {c: st[-1] for c, st in stacks.items() if st}


def _spark_cells(df):
    return {(r.rowkey, r.family, r.qualifier): (r.version, r.value) for r in df.collect()}


def test_cell_upsert_matches_replay(spark, sf_dir):
    want = _replay_cells(_rows(sf_dir, "cell_log"), with_deletes=False)
    assert _spark_cells(K.cell_upsert(spark, sf_dir)) == want


def test_cell_delete_latest_matches_replay(spark, sf_dir):
    want = _replay_cells(_rows(sf_dir, "cell_log"), with_deletes=True)
    assert _spark_cells(K.cell_delete_latest(spark, sf_dir)) == want


def test_cell_delete_latest_on_odd_rows(spark, odd_dir):
    want = _replay_cells(_rows(odd_dir, "cell_log"), with_deletes=True)
    assert _spark_cells(K.cell_delete_latest(spark, odd_dir)) == want


def _replay_keys(rows, as_of):
    rows = sorted((r for r in rows if r["ts"] <= as_of), key=lambda r: (r["ts"], r["seq"]))
    state = {}
    for r in rows:
        k, ts = r["key"], r["ts"]
        cur = state.get(k)
        alive = cur is not None and (cur[2] is None or cur[2] > ts)
        if r["op"] == "set":
            sec = r["expire_seconds"]
            exp = ts + dt.timedelta(seconds=sec) if sec is not None and sec > 0 else None
            state[k] = (r["value"], ts, exp)
        elif r["op"] == "del":
            state.pop(k, None)
        elif r["op"] == "expire" and alive and r["expire_seconds"] is not None:
            state[k] = (cur[0], cur[1], ts + dt.timedelta(seconds=r["expire_seconds"]))
    return {
        k: (bytes(v[0]) if v[0] is not None else None, v[1], v[2])
        for k, v in state.items()
        if v[2] is None or v[2] > as_of
    }


def _naive(t):
    return None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _check_keys(spark, data_dir):
    want = {k: (v, _naive(s), _naive(e)) for k, (v, s, e) in _replay_keys(_rows(data_dir, "key_changes"), K.AS_OF).items()}
    got = {
        r.key: (bytes(r.value) if r.value is not None else None, r.set_at, r.expires_at)
        for r in K.latest_state_with_expiry(spark, data_dir).collect()
    }
    assert got == want


def test_keys_alive_match_replay(spark, sf_dir):
    _check_keys(spark, sf_dir)


def test_keys_alive_on_odd_rows(spark, odd_dir):
    _check_keys(spark, odd_dir)


def test_delete_uncovers_previous_version(spark):
    from strata.operators.keyed import cell_lookup, replay_with_deletes

    rows = [("r", "info", "c", "x", 1, "put"), ("r", "info", "c", "y", 2, "put")]
    df = spark.createDataFrame(rows, "rowkey string, family string, qualifier string, value string, version long, op string")
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "cells-example")
    df.write.mode("overwrite").parquet(path)
    log = spark.read.parquet(path)
    assert [r.value for r in replay_with_deletes(log).collect()] == ["y"]
    deleted = log.unionByName(spark.createDataFrame([("r", "info", "c", None, 3, "delete")], log.schema))
    deleted.write.mode("overwrite").parquet(path + "-2")
    assert [r.value for r in replay_with_deletes(spark.read.parquet(path + "-2")).collect()] == ["x"]
    req = spark.createDataFrame([("r", "info", "c"), ("r", "info", "zz")], "rowkey string, family string, qualifier string")
    store = replay_with_deletes(spark.read.parquet(path + "-2"))
    assert sorted(r.value for r in cell_lookup(store, req).collect()) == ["", "x"]


def test_chunking_does_not_change_results(spark, sf_dir):
    from strata.operators.keyed import keys_alive_at, replay_with_deletes

    log = spark.read.parquet(f"{sf_dir}/cell_log.parquet")
    want = _replay_cells(_rows(sf_dir, "cell_log"), with_deletes=True)
    for chunk in (1, 1000, 10**15):
        assert _spark_cells(replay_with_deletes(log, chunk_ms=chunk)) == want
    # every chunk treated as hot and cut into blocks of one or a few rows
    for block in (1, 3):
        assert _spark_cells(replay_with_deletes(log, chunk_ms=10**15, hot_rows=0, block_rows=block)) == want
    changes = spark.read.parquet(f"{sf_dir}/key_changes.parquet")
    expect = {k: (v, _naive(s), _naive(e)) for k, (v, s, e) in _replay_keys(_rows(sf_dir, "key_changes"), K.AS_OF).items()}
    for kwargs in ({"chunk_seconds": 1}, {"chunk_seconds": 60}, {"chunk_seconds": 10**9},
                   {"chunk_seconds": 10**9, "hot_rows": 0, "block_rows": 1}):
        got = {
            r.key: (bytes(r.value) if r.value is not None else None, r.set_at, r.expires_at)
            for r in keys_alive_at(changes, K.AS_OF, **kwargs).collect()
        }
        assert got == expect


def test_split_hot_chunks_on_odd_rows(spark, odd_dir):
    from strata.operators.keyed import replay_with_deletes

    log = spark.read.parquet(f"{odd_dir}/cell_log.parquet")
    want = _replay_cells(_rows(odd_dir, "cell_log"), with_deletes=True)
    assert _spark_cells(replay_with_deletes(log, chunk_ms=10**15, hot_rows=0, block_rows=2)) == want


def test_expiry_chain_across_chunks(spark):
    import datetime as dt

    from strata.operators.keyed import keys_alive_at

    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    def s(n):
        return t0 + dt.timedelta(seconds=n)

    # made-up change log: key "a" is extended in time, key "b" misses its window and stays expired
    rows = [
        (1, "a", "set", b"x", 10, s(0)), (2, "a", "expire", None, 10, s(5)), (3, "a", "expire", None, 100, s(14)),
        (4, "b", "set", b"y", 10, s(0)), (5, "b", "expire", None, 10, s(5)), (6, "b", "expire", None, 100, s(20)),
    ]
    df = spark.createDataFrame(rows, "seq long, key string, op string, value binary, expire_seconds int, ts timestamp")
    for kwargs in ({}, {"chunk_seconds": 1}, {"chunk_seconds": 10**6, "hot_rows": 0, "block_rows": 1}):
        got = {r.key: r.expires_at for r in keys_alive_at(df, s(50), **kwargs).collect()}
        assert got == {"a": s(114)}


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_keys_alive_match_sql(spark, sf_dir, odd_dir, which):
    from tests.oracle import assert_same

    data_dir = sf_dir if which == "sf" else odd_dir
    assert_same(K.latest_state_with_expiry(spark, data_dir), data_dir, K.LATEST_STATE_WITH_EXPIRY_SQL)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_cell_jobs_match_sql(spark, sf_dir, odd_dir, which):
    from tests.oracle import assert_same

    data_dir = sf_dir if which == "sf" else odd_dir
    assert_same(K.cell_upsert(spark, data_dir), data_dir, K.CELL_UPSERT_SQL)
    assert_same(K.cell_delete_latest(spark, data_dir), data_dir, K.CELL_DELETE_LATEST_SQL)


def test_store_results_do_not_change_with_later_runs(spark, sf_dir, odd_dir):
    first = K.cell_upsert(spark, odd_dir)
    before = sorted(map(tuple, first.collect()), key=str)
    K.cell_upsert(spark, sf_dir)
    assert sorted(map(tuple, first.collect()), key=str) == before


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_daily_changes_match_a_replay_and_add_up(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = _rows(data_dir, "cell_log")
    date = lambda r: dt.datetime.fromtimestamp(r["version"] / 1000, dt.timezone.utc).date()
    want, before = {}, {}
    for day in sorted({date(r) for r in rows}):
        after = _replay_cells([r for r in rows if date(r) <= day], with_deletes=True)
        for cell in before.keys() | after.keys():
            if before.get(cell) != after.get(cell):
                change = "added" if cell not in before else "removed" if cell not in after else "changed"
                want[day, cell] = (change, *after.get(cell, (None, None)))
        before = after
    got = K.cell_daily_changes(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {(r.day, (r.rowkey, r.family, r.qualifier)): (r.change, r.version, r.value) for r in got} == want
