"""A live slot-criticality table fed by a stream of station readings.

Every valid reading counts, however late it arrives, so the aggregate has no
watermark; its state holds one row per (station, weekday, hour), which is
bounded by the number of stations, not by the number of readings.  Each
trigger publishes the complete table, at most 168 rows per station, into a
folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.functions.time import weekday_name
from flowlab.operators.aggregates import count_when
from flowlab.plans.mobility import SLOT_KEYS, valid_readings
from flowlab.session import new_work_dir, use_utc
from flowlab.sources.tables import stream_path
from flowlab.streaming.runs import changelog_writer, run_until_idle, start

READING_SCHEMA = T.StructType(
    [
        T.StructField("station", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("used_slots", T.IntegerType()),
        T.StructField("free_slots", T.IntegerType()),
    ]
)


def reading_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(READING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def slot_counts(readings: DataFrame) -> DataFrame:
    """Per slot: valid readings and those with no free slot."""
    return (
        valid_readings(readings)
        .groupBy("station", weekday_name("ts").alias("dayofweek"), F.hour("ts").alias("hour"))
        .agg(count_when(F.col("free_slots") == 0).alias("_full"), F.count("*").alias("_n"))
    )


def start_live_slots(
    spark: SparkSession,
    source: str,
    sink_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger_seconds: int = 10,
    available_now: bool = False,
):
    """Start the live table; each trigger publishes the complete slot table under ``sink_dir``."""
    use_utc(spark)
    counts = slot_counts(reading_stream(spark, source, file_glob, max_files_per_trigger))

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(changelog_writer(sink_dir))
    )
    return start(writer, trigger_seconds, available_now)


def current_slots(
    spark: SparkSession, sink_dir: str, as_of_batch: int | None = None
) -> DataFrame:
    """The complete slot table after the newest trigger (or after trigger ``as_of_batch``)."""
    tables = spark.read.parquet(sink_dir)
    if as_of_batch is None:
        as_of_batch = tables.select(F.max("batch_id")).scalar()
    latest = tables.filter(F.col("batch_id") == as_of_batch)
    return latest.select(*SLOT_KEYS, (F.col("_full") / F.col("_n")).cast("double").alias("criticality"))


def live_slot_criticality_run(
    spark: SparkSession, source: str, work_dir: str, file_glob: str | None = None, limit_seconds: float | None = None
) -> DataFrame:
    """Process every reading file now in ``source`` (resuming from the checkpoint) and return the table."""
    query = start_live_slots(
        spark, source, f"{work_dir}/slots", f"{work_dir}/checkpoint", file_glob=file_glob, available_now=True
    )
    run_until_idle(query, limit_seconds)
    return current_slots(spark, f"{work_dir}/slots")


def live_slot_criticality_job(spark: SparkSession, base: str) -> DataFrame:
    work = new_work_dir(spark, "live-slots")
    return live_slot_criticality_run(spark, stream_path(base, "station_readings"), work)
