import json

from strata.streaming.offsets import backlog, positions, starting_offsets_json


def test_backlog_counts_messages_not_offsets(spark):
    """Gaps, positions before, between and after the messages, groups without a stored offset."""
    log = [("t", p, offset) for p in (0, 1) for offset in range(100, 5000, 7)] + [("u", 0, 5)]
    stored = [("t", 0, "a", 0), ("t", 0, "b", 101), ("t", 0, "c", 2048), ("t", 1, "c", 9999), ("t", 0, "d", None), ("t", 7, "e", 3), ("v", 0, "f", 1)]
    logged = spark.createDataFrame(log, "topic string, partition int, offset long")
    places = positions(logged, spark.createDataFrame(stored, "topic string, partition int, groupid string, offset long"))
    saved = {row[:3]: row[3] for row in stored if row[3] is not None}
    want = []
    for group in "abcde":
        for p in (0, 1):
            start = saved.get(("t", p, group), max(r[2] for r in log if r[:2] == ("t", p)) + 1)
            want.append((group, p, start, sum(r[:2] == ("t", p) and r[2] >= start for r in log)))
    for block in (1, 64, 10**6):
        got = backlog(logged, places, block).select("groupid", "partition", "start_offset", "backlog").collect()
        assert sorted(map(tuple, got)) == sorted(want)
    assert json.loads(starting_offsets_json(places.where("groupid = 'c'"))) == {"t": {"0": 2048, "1": 9999}}
