"""Histories per key: running totals, patches before failures, concurrent viewers, full spells, load quantiles."""

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flowlab.operators.timelines import running
from flowlab.plans import commerce, mobility, operations

from .helpers import d, spark_rows, ts


def minutes(n):
    return dt.datetime(2020, 3, 1) + dt.timedelta(minutes=n)


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_running_totals_do_not_depend_on_blocks(spark, block):
    rng = random.Random(block)
    rows = [(k, at, rng.choice([None, *range(-5, 6)])) for k in "ab" for at in rng.sample(range(100), 40)]
    df = spark.createDataFrame([*rows, (None, 1, 1), ("a", None, 1)], "k string, at int, v int")
    for total, with_own in (("sum", True), ("sum", False), ("max", True), ("max", False)):
        found = running(df, "k", "at", F.floor(F.col("at") / block), "v", "total", total, with_own)
        want = []
        for k, at, v in rows:
            seen = [x for own, t, x in rows if own == k and (t < at or with_own and t == at) and x is not None]
            want.append((k, at, v, sum(seen) if total == "sum" else max(seen, default=None)))
        assert spark_rows(found) == sorted(want, key=repr)


def test_patch_before_failure(spark):
    applied = [(1, 1, d("2017-12-31")), (2, 1, d("2018-01-05")), (9, 1, d("2018-01-05")), (9, 1, d("2018-01-05")), (3, 1, d("2018-01-06")), (4, 2, d("2019-01-01"))]
    failures = [(ts(t), sid, "fan", 1) for t, sid in (("2017-12-31 23:59:00", 1), ("2018-01-05 10:00:00", 1), ("2018-01-06 00:00:00", 1), ("2018-01-06 00:00:00", 1), ("2020-06-01 00:00:00", 1), ("2018-01-01 00:00:00", 2), ("2018-01-01 00:00:00", 3))]
    found = operations.patch_before_failure(
        spark.createDataFrame(failures, "ts timestamp, sid long, failure_type string, downtime int"),
        spark.createDataFrame(applied, "pid long, sid long, date date"),
        spark.createDataFrame([(1, "one"), (3, "three")], "pid long, software string"),
    )
    none = (None, None, None, None)
    want = [
        (1, failures[0][0], "fan", *none), (1, failures[1][0], "fan", 1, d("2017-12-31"), "one", 5),
        *2 * [(1, failures[2][0], "fan", 9, d("2018-01-05"), None, 1)], (1, failures[4][0], "fan", 3, d("2018-01-06"), "three", 877),
        (2, failures[5][0], "fan", *none), (3, failures[6][0], "fan", *none),
    ]
    assert spark_rows(found) == sorted(want, key=repr)


def test_concurrent_viewers(spark):
    rng = random.Random(3)
    rows = [(rng.choice("xyz"), rng.choice("mn"), minutes(a), minutes(a + rng.randrange(-5, 900))) for a in rng.choices(range(4000), k=150)]
    rows += [("x", "one", minutes(0), minutes(9)), ("y", "one", minutes(9), minutes(12)), ("x", "none", minutes(5), minutes(5)), ("x", "open", minutes(5), None)]
    want = {}
    for _, mid, at, end in sorted(rows, key=lambda r: r[2]):
        now = {u for u, m, a, b in rows if m == mid and b and a <= at < b}
        if end and end > at and len(now) > want.get(mid, (0,))[0]:
            want[mid] = (len(now), at)
    found = commerce.peak_concurrent_viewers(spark.createDataFrame(rows * 2, "username string, mid string, start_ts timestamp, end_ts timestamp"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want and want["one"] == (1, minutes(0))


def test_longest_full_spells(spark):
    rng = random.Random(4)
    rows = [(s, minutes(m), rng.choice([0, 5, None]), rng.choice([0, 0, 0, 0, 2])) for s in range(4) for m in rng.choices(range(0, 9000, 30), k=120)]
    rows += [(9, minutes(1), 5, 1), (10, minutes(1), 0, 0)]
    moments = collections.defaultdict(dict)
    for s, at, used, free in rows:
        if used is not None and (used or free):
            moments[s][at] = moments[s].get(at, True) and free == 0
    want = {}
    for s, own in moments.items():
        run = []
        for at in sorted(own):
            run = [*run, at] if own[at] else []
            if len(run) > want.get(s, (0,))[0]:
                want[s] = (len(run), run[0], at)
    found = mobility.longest_full_spells(spark.createDataFrame(rows * 2, "station long, ts timestamp, used_slots int, free_slots int"))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want


def test_load_quantiles_come_from_stored_months(spark, tmp_dir):
    rng = random.Random(5)
    rows = [(dt.datetime(2018, month, 1 + k % 28), 7, rng.random() ** month * 100) for month in (3, 4, 5) for k in range(4000)]
    log = spark.createDataFrame([*rows, (dt.datetime(2018, 4, 30, 23), 8, 5.0)], "ts timestamp, vsid long, cpu double")
    operations.write_load_summaries(log, tmp_dir + "/load")
    for first, last in ((3, 5), (4, 4)):
        found = {r["vsid"]: r for r in operations.load_quantiles(spark, tmp_dir + "/load", f"2018-0{first}", f"2018-0{last}").collect()}
        own = sorted(cpu for at, _, cpu in rows if first <= at.month <= last)
        assert found[7]["samples"] == len(own) and tuple(found[8])[1:] == (1, 5.0, 5.0, 5.0)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            below = sum(x < found[7][name] for x in own) / len(own)
            assert abs(below - q) <= 0.005
    # A month that is delivered again replaces its own summaries only.
    operations.write_load_summaries(log.filter("vsid = 8"), tmp_dir + "/load")
    assert {r["vsid"]: r["samples"] for r in operations.load_quantiles(spark, tmp_dir + "/load", "2018-03", "2018-05").collect()} == {7: 8000, 8: 1}


def test_failure_totals(spark):
    failures = spark.createDataFrame([(1, 5), (1, None), (2, 7), (3, 1), (4, 9), (9, 9)], "sid long, downtime int")
    servers = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "gone")], "sid long, dc_id string")
    centers = spark.createDataFrame([("a", "Turin", "Italy", "Europe"), ("b", "Turin", "Italy", "europe")], "dc_id string, city string, country string, continent string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in operations.failure_totals_by_place(failures, servers, centers).collect()}
    assert len(found) == 9 and found[None, None, None, None] == (4, 13, 3)
    assert found["Europe", "Italy", "Turin", "a"] == found["Europe", None, None, None] == (3, 12, 2)
