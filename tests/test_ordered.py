"""Balanced ordered scans: a key spread over many partitions gives exact results."""

import datetime as dt
import random

import pytest

from weft.operators.ordered import gap_sessions, next_value, previous_value, range_sorted


@pytest.fixture
def many_partitions(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                          "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def _rows():
    # Made-up submissions: key 1 holds most rows; times repeat and cluster.
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1)
    rows, rid = [], 0
    for key, n in ((1, 1500), (2, 40), (3, 1)):
        t = base
        for _ in range(n):
            t += dt.timedelta(minutes=rng.choice([0, 1, 5, 29, 30, 31, 45, 240]))
            rid += 1
            rows.append((key, t, rid))
    return rows


def test_previous_and_next_values_cross_partitions(spark, many_partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, id int")
    s = range_sorted(df, ["k", "t", "id"])
    assert s.where("k = 1").select("_part").distinct().count() > 4
    got = previous_value(s, "k", ["t", "id"], "t", "prev")
    got = {r.id: (r.prev, r.nxt) for r in next_value(got, "k", ["t", "id"], "t", "nxt").collect()}
    by_key = {}
    for k, t, i in sorted(rows):
        by_key.setdefault(k, []).append((t, i))
    for seq in by_key.values():
        for j, (t, i) in enumerate(seq):
            want_prev = seq[j - 1][0] if j else None
            want_next = seq[j + 1][0] if j + 1 < len(seq) else None
            assert got[i] == (want_prev, want_next)


def test_gap_sessions_match_python(spark, many_partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, id int")
    got = sorted(tuple(r) for r in gap_sessions(df, "k", "t", "id", 30 * 60 * 1_000_000).collect())
    want = []
    for key in sorted({r[0] for r in rows}):
        times = sorted(t for k, t, _ in rows if k == key)
        start, last, n = times[0], times[0], 0
        for t in times:
            if t - last > dt.timedelta(minutes=30):
                want.append((key, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((key, start, last, n))
    assert got == sorted(want)
