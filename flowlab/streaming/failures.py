"""Failures that follow a patch on the same server, while both are still arriving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.session import new_work_dir, use_utc
from flowlab.sources.tables import stream_path
from flowlab.streaming.runs import changelog_writer, run_until_idle, start

APPLIED_SCHEMA = "pid long, sid long, date date"
FAILURE_SCHEMA = "ts timestamp, sid long, failure_type string, downtime int"
RESULT_SCHEMA = "sid long, pid long, applied date, ts timestamp, failure_type string"


def failures_after_patches(applied: DataFrame, failures: DataFrame, days: int = 7, late: str = "30 days") -> DataFrame:
    """(sid, pid, applied, ts, failure_type): each failure with each patch that its server got 1 to ``days`` days before.

    Both inputs can be streams.  A row waits for partners of the other stream until that stream's watermark, ``late``
    behind its newest row, shows that none can follow; then it leaves the state.
    """
    # A failure's partners lie in two neighbouring periods of ``days`` days at most.  With the period in the key, rows meet
    # only those of about their own time, and a server with very many rows is spread over the tasks.
    def period(day: Column) -> Column:
        return F.floor(F.unix_date(day) / days)

    patched = applied.select("sid", "pid", F.col("date").alias("applied"), F.col("date").cast("timestamp").alias("patched_at"), period(F.col("date")).alias("period"))
    patched = patched.withWatermark("patched_at", late).alias("p")
    day = F.to_date("ts")
    periods = F.sequence(period(F.date_sub(day, days)), period(F.date_sub(day, 1)))
    failed = failures.withWatermark("ts", late).select("sid", "ts", "failure_type", F.explode(periods).alias("period")).alias("f")
    follows = F.expr(
        f"f.sid = p.sid AND f.period = p.period AND f.ts >= p.patched_at + INTERVAL 1 DAY AND f.ts < p.patched_at + INTERVAL {days + 1} DAYS"
    )
    return patched.join(failed, follows).select("p.sid", "pid", "applied", "ts", "failure_type")


def failures_after_patches_run(
    spark: SparkSession, applied: str, failures: str, work_dir: str, days: int = 7, late: str = "30 days", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every file now in both folders and return all pairs found so far; a later run with the same ``work_dir`` reads new files only."""
    use_utc(spark)
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    streams = [spark.readStream.schema(s).options(**limit).parquet(path) for s, path in ((APPLIED_SCHEMA, applied), (FAILURE_SCHEMA, failures))]
    writer = (
        failures_after_patches(*streams, days, late)
        .writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(changelog_writer(f"{work_dir}/pairs"))
    )
    run_until_idle(start(writer, None, True))
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{work_dir}/pairs/*")


def failures_after_patch_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Failures within a week of a patch, from the tables of a data folder read as streams."""
    work = new_work_dir(spark, "failures-after-patches")
    return failures_after_patches_run(spark, stream_path(base, "applied_patches"), stream_path(base, "server_failures"), work)


# --- SQL statement of the same result (DuckDB dialect), used to check the job ----------

FAILURES_AFTER_PATCH_STREAM_SQL = """
SELECT a.sid, a.pid, a.date AS applied, timezone('UTC', f.ts) AS ts, f.failure_type
FROM applied_patches a JOIN server_failures f ON a.sid = f.sid AND CAST(f.ts AS DATE) BETWEEN a.date + 1 AND a.date + 7
"""
