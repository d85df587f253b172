import collections
import datetime as dt
import os
import random
import time

from pyspark.sql import functions as F

from flowlab.plans import mobility
from flowlab.streaming import failures, slots
from tests.conftest import rows
from tests.helpers import spark_rows, ts

TWEETS = "id long, ts timestamp, text string"


def _write_parts(spark, df, folder, parts):
    staged = folder + "/staged"
    df.repartitionByRange(parts, "ts").write.parquet(staged)
    return sorted(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet"))


def _deliver(files, watched):
    os.makedirs(watched, exist_ok=True)
    for f in files:
        os.link(f, os.path.join(watched, os.path.basename(f)))


def test_live_slots_restart_equals_batch(spark, tmp_dir, sf001):
    readings = spark.read.parquet(sf001 + "/station_readings.parquet")
    files = _write_parts(spark, readings, tmp_dir, 4)
    watched = tmp_dir + "/watched"
    _deliver(files[:1], watched)
    first = slots.live_slot_criticality_run(spark, watched, tmp_dir + "/job")
    assert spark_rows(first) == spark_rows(mobility.slot_criticality(spark.read.parquet(files[0])))
    _deliver(files[1:], watched)
    final = slots.live_slot_criticality_run(spark, watched, tmp_dir + "/job")
    assert spark_rows(final) == spark_rows(mobility.slot_criticality(readings))
    # The table as it stood after the first run is still readable from the changelog.
    assert spark_rows(slots.current_slots(spark, tmp_dir + "/job/slots", as_of_batch=0)) == spark_rows(first)


def _simulate_watermark(rows, parts, size, delay_s):
    """Expected counts of a watermarked sliding count, one file per micro-batch.

    The watermark after batch i is the largest event time seen so far minus
    the delay; a tweet's window is dropped as late when it ended at or before
    the watermark that was in effect for the previous batch.
    """
    import datetime as dt
    import re
    from collections import Counter

    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def micros(r):
        return int((r["ts"].astimezone(dt.timezone.utc) - epoch).total_seconds() * 1_000_000)

    expected, in_effect, top = Counter(), [None], None
    for i in range(parts):
        batch = rows[i * size:(i + 1) * size]
        late = in_effect[i - 1] if i >= 1 else None
        for r in batch:
            us = micros(r)
            first = us - us % 10_000_000
            tags = [t.lower() for t in re.split(r"[ \t\n\r\f\v]+", r["text"] or "") if t.startswith("#")]
            for k in range(3):
                start = first - k * 10_000_000
                if late is not None and start + 30_000_000 <= late:
                    continue
                for tag in tags:
                    expected[(start, tag)] += 1
        top = max([top or 0] + [micros(r) for r in batch])
        in_effect.append(top - delay_s * 1_000_000)
    return expected


def _write_files(df, folder, n):
    """``n`` files, one after the other, so that a stream can take them apart."""
    for k in range(n):
        df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(n)) == k).coalesce(1).write.mode("append").parquet(folder)


def test_failures_after_patches_in_any_order(spark, tmp_dir):
    applied = [(p, s, dt.date(2018, 5, 3)) for p, s in ((1, 1), (2, 1), (2, 1), (3, 2))]
    failed = [(dt.datetime(2018, 5, day, h), 1, "fan", 1) for day, h in ((3, 23), (4, 0), (10, 23), (11, 0))]
    tables = {"applied": spark.createDataFrame(applied, failures.APPLIED_SCHEMA), "failed": spark.createDataFrame(failed, failures.FAILURE_SCHEMA)}
    want = sorted((1, p, ts) for p in (1, 2, 2) for ts, *_ in failed[1:3])
    for first, second in (("applied", "failed"), ("failed", "applied")):
        base = f"{tmp_dir}/{first}"
        for name in (first, second):
            tables[second].limit(0).write.mode("ignore").parquet(f"{base}/{second}")
            tables[name].coalesce(1).write.mode("append").parquet(f"{base}/{name}")
            found = failures.failures_after_patches_run(spark, f"{base}/applied", f"{base}/failed", f"{base}/work")
        assert sorted((r["sid"], r["pid"], r["ts"]) for r in found.collect()) == want


def test_failures_of_one_server_are_joined_in_many_tasks(spark):
    applied = [(k, 1, dt.date(1969, 12, 1) + dt.timedelta(days=k)) for k in range(70)]
    failed = [(dt.datetime(1969, 12, 1, 23) + dt.timedelta(days=k), 1, "fan", 1) for k in range(70)]
    tables = spark.createDataFrame(applied, failures.APPLIED_SCHEMA), spark.createDataFrame(failed, failures.FAILURE_SCHEMA)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for days in (1, 3, 7):
            found = failures.failures_after_patches(*tables, days).select("pid", "ts", F.spark_partition_id().alias("task")).collect()
            want = sorted((p, ts) for p, _, day in applied for ts, *_ in failed if 1 <= (ts.date() - day).days <= days)
            assert sorted((r["pid"], r["ts"]) for r in found) == want
            assert len({r["task"] for r in found}) > 2
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
