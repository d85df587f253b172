"""Patch failure report, reading audit and free-slot forecast on small rows."""

import datetime as dt
import itertools
import random

from flowlab.plans import mobility, operations, reviews

from .helpers import d, spark_rows, ts

READINGS = "station long, ts timestamp, used_slots int, free_slots int"


def test_patch_failure_report(spark):
    day = lambda text: (ts(text + " 12:00:00"), 1, "fan")
    failures = [(*day("2018-05-01"), 5), (*day("2018-05-31"), 100), (*day("2018-06-30"), None), (*day("2018-07-01"), 100), (*day("2018-04-30"), 100), (*day("2018-06-01"), 7), (*day("2018-06-01"), 7)]
    applied = [(1, 1, d("2018-05-31")), (1, 1, d("2018-06-20")), (1, 2, d("2018-05-31")), (2, 1, d("2018-05-31")), (3, 2, d("2018-01-01")), (9, 1, d("2018-01-01"))]
    found = operations.patch_failure_report(
        spark.createDataFrame([(1, "one"), (2, None), (3, "three"), (4, "never")], "pid long, software string"),
        spark.createDataFrame(applied, "pid long, sid long, date date"),
        spark.createDataFrame(failures, "ts timestamp, sid long, failure_type string, downtime int"),
    )
    assert spark_rows(found) == sorted([(1, "one", 2, 1, 3, 5, 14), (2, None, 1, 1, 3, 5, 14), (3, "three", 1, 0, 0, 0, 0)], key=repr)


def test_reading_audit(spark, tmp_dir):
    at, later = ts("2023-03-01 10:00:00"), ts("2023-03-01 10:02:00")
    rows = [(1, at, 3, 5), (1, at, 3, 5), (1, at, 4, 4), (1, at, 0, 0), (1, later, None, 4), (1, later, None, 4), (1, later, 1, 1), (2, at, 3, 5)]
    found = mobility.write_station_reading_audit(spark.createDataFrame(rows, READINGS), tmp_dir)
    assert spark_rows(found) == [(1, at.date(), 7, 1, 2, 2, 2), (2, at.date(), 1, 1, 0, 0, 0)]
    assert spark_rows(spark.read.parquet(f"{tmp_dir}/clean")) == sorted([(1, later, 1, 1), (2, at, 3, 5)], key=repr)
    reasons = [r["reason"] for r in spark.read.parquet(f"{tmp_dir}/quarantine").collect()]
    assert sorted(reasons) == ["conflicting"] * 2 + ["faulty"] * 2


def test_forecast_learns_weekly_slots_from_earlier_readings_only(spark):
    rng = random.Random(6)
    moments = [dt.datetime(2023, 7, 1) + dt.timedelta(hours=h) for h in range(62 * 24)]
    busy = lambda t: 2 if t.weekday() < 5 and 8 <= t.hour < 18 else 16
    rows = [(s, t, 20 - f, f) for s in (1, 2) for t in moments for f in [busy(t) + rng.randrange(-2, 3)]]
    rows += [(3, dt.datetime(2023, 8, 5, 9), 10, 10), (4, dt.datetime(2023, 8, 5, 9), 0, 0)]
    forecast = mobility.free_slot_forecast(spark.createDataFrame(rows, READINGS))
    found = {tuple(r)[:3]: r for r in forecast.collect()}
    errors = mobility.forecast_errors(forecast).first()
    assert errors["model"] < 0.5 * errors["station_mean"]
    assert len(found) == 2 * 168 + 1 and found[1, "Tue", 9]["predicted"] < 0.35 < 0.6 < found[1, "Sun", 9]["predicted"]
    changed = [r if r[1].month < 8 else (r[0], r[1], 1, 1) for r in rows]
    again = mobility.free_slot_forecast(spark.createDataFrame(changed, READINGS)).collect()
    assert all(r["predicted"] == found[tuple(r)[:3]]["predicted"] for r in again if r["station"] < 3)
    first = mobility.free_slot_forecast(spark.createDataFrame(rows[-2:], READINGS)).collect()
    assert [(r["station"], r["predicted"]) for r in first] == [(3, 0.5)]


def test_product_sets_and_communities(spark):
    rng = random.Random(7)
    rows = [(f"u{u}", p) for u in range(12) for p in rng.sample("ABCDEFGH", 4)] + [("x", p) for p in "JKLM"] * 2 + [("y", p) for p in "JKLM"] + [("z", "Z")]
    df = spark.createDataFrame(rows, "user_id string, product_id string")
    by = {}
    for u, p in rows:
        by.setdefault(p, set()).add(u)
    want = {}
    for size in range(3, 9):
        for own in itertools.combinations(sorted(by), size):
            if len(users := set.intersection(*(by[p] for p in own))) >= 2:
                want[own] = len(users)
    assert {tuple(r["products"]): r["users"] for r in reviews.frequent_product_sets(df).collect()} == want and ("J", "K", "L", "M") in want
    assert reviews.frequent_product_sets(df.filter("user_id = 'z'")).count() == 0

    group = {p: {p} for p in by}
    for a, b in itertools.combinations(by, 2):
        if len(by[a] & by[b]) > 1 and 5 * len(by[a] & by[b]) >= len(by[a] | by[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for p in group[b]:
                group[p] = group[a]
    assert spark_rows(reviews.product_communities(df)) == sorted(((p, min(g), len(g)) for p, g in group.items()), key=repr)
