"""Server operations: performance samples, failures, patches, energy and robots.

Tables: perf_log (ts, vsid, cpu, ram), server_failures (ts, sid,
failure_type, downtime), servers (sid, ip, dc_id, model, os), patches (pid,
release_date, software, description), applied_patches (pid, sid, date),
data_centers (dc_id, ..., continent), energy_readings (dc_id, date, kwh).
Periods are UTC calendar periods; repeated rows count unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.time import between_days, in_month, in_years
from flowlab.operators.aggregates import count_when, exceeds_share, top_k
from flowlab.operators.dimensions import attach_activity
from flowlab.operators.timelines import running
from flowlab.session import new_work_dir, use_utc
from flowlab.sources.delimited import ingest_log
from flowlab.sources.sinks import deliver, write_lines, write_table
from flowlab.sources.tables import read_table

# --- performance samples ---------------------------------------------------


def overloaded_servers(
    perf_log: DataFrame,
    year: int = 2018,
    month: int = 5,
    first_hour: int = 9,
    last_hour: int = 17,
    cpu_above: float = 99.8,
    min_samples: int = 10_000,
) -> DataFrame:
    """Servers with at least ``min_samples`` samples with cpu > ``cpu_above`` in office hours of the month."""
    rows = perf_log.filter(
        in_month(perf_log, "ts", year, month)
        & F.hour("ts").between(first_hour, last_hour)
        & (F.col("cpu") > F.lit(cpu_above))
    )
    return rows.groupBy("vsid").count().filter(F.col("count") >= min_samples).select("vsid")


def busy_server_hours(
    perf_log: DataFrame, cpu_thr: float, ram_thr: float, year: int = 2018, month: int = 5
) -> DataFrame:
    """(vsid, hour of day) whose mean cpu and mean non-null ram over the month exceed the thresholds."""
    rows = perf_log.filter(in_month(perf_log, "ts", year, month))
    return (
        rows.groupBy("vsid", F.hour("ts").alias("hour"))
        .agg(F.avg("cpu").alias("_cpu"), F.avg("ram").alias("_ram"))
        .filter((F.col("_cpu") > F.lit(cpu_thr)) & (F.col("_ram") > F.lit(ram_thr)))
        .select("vsid", "hour")
    )


def unbalanced_server_days(
    perf_log: DataFrame, year: int = 2018, month: int = 5, high: float = 90, low: float = 10, min_hours: int = 8
) -> DataFrame:
    """Server days with at least ``min_hours`` hours whose peak cpu is > high and as many whose peak is < low."""
    hourly = (
        perf_log.filter(in_month(perf_log, "ts", year, month))
        .groupBy("vsid", F.to_date("ts").alias("date"), F.hour("ts").alias("_hour"))
        .agg(F.max("cpu").alias("_peak"))
    )
    return (
        hourly.groupBy("vsid", "date")
        .agg(
            count_when(F.col("_peak") > F.lit(high)).alias("_hi"),
            count_when(F.col("_peak") < F.lit(low)).alias("_lo"),
        )
        .filter((F.col("_hi") >= min_hours) & (F.col("_lo") >= min_hours))
        .select("vsid", "date")
    )


# --- failures ----------------------------------------------------------------


def servers_with_both_failures(
    failures: DataFrame, year: int = 2016, month: int = 4, first="RAM", second="hard_drive"
) -> DataFrame:
    """Servers with at least one failure of each of two exact types in the month."""
    rows = failures.filter(in_month(failures, "ts", year, month) & F.col("failure_type").isin(first, second))
    return (
        rows.groupBy("sid")
        .agg(
            count_when(F.col("failure_type") == F.lit(first)).alias("_a"),
            count_when(F.col("failure_type") == F.lit(second)).alias("_b"),
        )
        .filter((F.col("_a") > 0) & (F.col("_b") > 0))
        .select("sid")
    )


def failure_prone_datacenters(
    failures: DataFrame, servers: DataFrame, year: int = 2017, min_failures: int = 365
) -> DataFrame:
    """Data centres with at least ``min_failures`` failures of their servers in the year.

    Failures are counted per server before the join, so the join sees one row per server.
    """
    per_server = failures.filter(in_years(failures, "ts", year)).groupBy("sid").agg(F.count("*").alias("_n"))
    return (
        per_server.join(servers.select("sid", "dc_id"), "sid")
        .groupBy("dc_id")
        .agg(F.sum("_n").alias("n"))
        .filter(F.col("n") >= min_failures)
    )


def chronically_failing_servers(
    failures: DataFrame, year: int = 2017, min_per_month: int = 2, max_downtime: int = 1440
) -> DataFrame:
    """Servers with ``min_per_month`` failures in each of the 12 months and total downtime > ``max_downtime``."""
    monthly = (
        failures.filter(in_years(failures, "ts", year))
        .groupBy("sid", F.month("ts").alias("_month"))
        .agg(F.count("*").alias("_n"), F.sum("downtime").alias("_down"))
    )
    return (
        monthly.groupBy("sid")
        .agg(count_when(F.col("_n") >= min_per_month).alias("_months"), F.sum("_down").alias("_down"))
        .filter((F.col("_months") == 12) & (F.col("_down") > max_downtime))
        .select("sid")
    )


# --- patches -------------------------------------------------------------------


def apps_with_more_patches(patches: DataFrame, earlier: int = 2017, later: int = 2018) -> DataFrame:
    """Software with more patches released in ``later`` than in ``earlier``; a year without patches is 0."""
    rows = patches.filter(in_years(patches, "release_date", earlier) | in_years(patches, "release_date", later))
    year = F.year("release_date")
    return (
        rows.groupBy("software")
        .agg(count_when(year == later).alias("_late"), count_when(year == earlier).alias("_early"))
        .filter(F.col("_late") > F.col("_early"))
        .select("software")
    )


def monthly_patch_leader(patches: DataFrame, year: int = 2017, first="Windows 10", second="Ubuntu 18.04") -> DataFrame:
    """Per month of the year, 'W' when ``first`` got more patches than ``second``, 'U' when fewer; ties omitted."""
    rows = patches.filter(in_years(patches, "release_date", year) & F.col("software").isin(first, second))
    return (
        rows.groupBy(F.month("release_date").alias("month"))
        .agg(
            count_when(F.col("software") == F.lit(first)).alias("_w"),
            count_when(F.col("software") == F.lit(second)).alias("_u"),
        )
        .filter(F.col("_w") != F.col("_u"))
        .select("month", F.when(F.col("_w") > F.col("_u"), F.lit("W")).otherwise(F.lit("U")).alias("leader"))
    )


def heavily_patched_servers(
    applied: DataFrame, years: tuple[int, int] = (2017, 2018), min_patches: int = 30
) -> DataFrame:
    """Servers with at least ``min_patches`` applied patches in either of two years."""
    first, second = years
    rows = applied.filter(in_years(applied, "date", first) | in_years(applied, "date", second))
    year = F.year("date")
    return (
        rows.groupBy("sid")
        .agg(count_when(year == first).alias("_a"), count_when(year == second).alias("_b"))
        .filter(F.greatest("_a", "_b") >= min_patches)
        .select("sid")
    )


def patch_decline_servers(
    servers: DataFrame, applied: DataFrame, earlier: int = 2018, later: int = 2019, ratio: float = 0.5
) -> DataFrame:
    """Servers whose applied patches in ``later`` fell below ``ratio`` times those of ``earlier``."""
    rows = applied.filter(in_years(applied, "date", earlier, later))
    year = F.year("date")
    counts = rows.groupBy("sid").agg(
        count_when(year == earlier).alias("_early"), count_when(year == later).alias("_late")
    )
    # late < ratio * early, exactly; a server with no rows in either year cannot pass.
    declining = counts.filter(~exceeds_share(F.col("_late"), F.col("_early"), ratio, strict=False))
    return servers.select("sid", "model").join(declining.select("sid"), "sid", "left_semi")


def lightly_patched_servers(servers: DataFrame, applied: DataFrame, mode: str = "any") -> DataFrame:
    """Servers never patched, or with a date of exactly one patch (``any``) or only such dates (``all``)."""
    if mode not in ("any", "all"):
        raise ValueError("mode must be 'any' or 'all'")
    daily = applied.groupBy("sid", "date").agg(F.count("*").alias("_d"))
    if mode == "any":
        per_server = daily.groupBy("sid").agg((count_when(F.col("_d") == 1) > 0).alias("_ok"))
    else:
        per_server = daily.groupBy("sid").agg((F.max("_d") == 1).alias("_ok"))
    joined = servers.select("sid", "model").join(per_server, "sid", "left")
    return joined.filter(F.coalesce(F.col("_ok"), F.lit(True))).select("sid", "model")


def distinct_models(servers: DataFrame) -> DataFrame:
    """One row: the number of distinct non-null models of a server list."""
    return servers.agg(F.count_distinct("model").alias("n_models"))


def most_patched_os(patches: DataFrame, first="2021-07-04", last="2022-07-03") -> DataFrame:
    """The software with the most patches released in the date range; ties go to the first in binary order."""
    counts = patches.filter(between_days(patches, "release_date", first, last)).groupBy("software").count()
    return top_k(counts, 1, [F.desc("count"), F.asc("software")]).select(F.col("software").alias("os"))


def release_day_patches(patches: DataFrame, applied: DataFrame, os="Ubuntu 2", min_applied: int = 100) -> DataFrame:
    """Patches of ``os`` applied more than ``min_applied`` times on their release date."""
    per_day = applied.groupBy("pid", "date").agg(F.count("*").alias("_a"))
    releases = patches.filter(F.col("software") == F.lit(os)).select("pid", F.col("release_date").alias("date"))
    return releases.join(per_day, ["pid", "date"]).filter(F.col("_a") > min_applied).select("pid")


def months_without_patches(servers: DataFrame, applied: DataFrame, year: int = 2021) -> DataFrame:
    """For every server, 12 minus its number of distinct months of the year with an applied patch."""
    months = (
        applied.filter(in_years(applied, "date", year))
        .groupBy("sid")
        .agg(F.count_distinct(F.month("date")).alias("_m"))
    )
    return attach_activity(servers.select("sid"), months, "sid", {"_m": 0}).select(
        "sid", (F.lit(12) - F.col("_m")).cast("int").alias("n_months")
    )


def patch_rollout_times(patches: DataFrame, applied: DataFrame) -> DataFrame:
    """(pid, software, servers, first_days, half_days, most_days) for each patch applied anywhere.

    The days from a patch's release until the first, half and nine tenths of its servers had it.
    A server has a patch from its first application there; earlier ones give negative days.
    """
    first = applied.groupBy("pid", "sid").agg(F.min("date").alias("_since"))
    delays = patches.select("pid", "software", "release_date").join(first, "pid")
    delays = delays.select("pid", "software", F.date_diff("_since", "release_date").alias("_days"))

    def reached(share: float):
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY _days)").cast("int")

    return delays.groupBy("pid", "software").agg(
        F.count("*").alias("servers"),
        F.min("_days").alias("first_days"),
        reached(0.5).alias("half_days"),
        reached(0.9).alias("most_days"),
    )


def patch_before_failure(failures: DataFrame, applied: DataFrame, patches: DataFrame) -> DataFrame:
    """Each failure with the last patch that its server had received on an earlier day.

    (sid, ts, failure_type, pid, applied, software, days): ``days`` from the patch to the failure.  Among several
    patches of one day the largest pid counts; all four are null without an earlier patch.  A server's history has
    one row per day at most, however often it fails.
    """
    received = applied.groupBy("sid", "date").agg(F.max("pid").alias("pid")).join(patches.select("pid", "software"), "pid", "left")
    last = F.struct(F.col("date").alias("applied"), "pid", "software")
    failed = failures.select("sid", F.to_date("ts").alias("date")).distinct()
    history = received.select("sid", "date", last.alias("patch")).unionByName(failed, allowMissingColumns=True)
    history = history.groupBy("sid", "date").agg(F.max("patch").alias("patch"))
    history = running(history, "sid", "date", F.year("date"), "patch", "last", total="max", with_own=False)
    dated = failures.withColumn("date", F.to_date("ts")).join(history.select("sid", "date", "last"), ["sid", "date"], "left")
    days = F.date_diff("date", "last.applied").alias("days")
    return dated.select("sid", "ts", "failure_type", "last.pid", "last.applied", "last.software", days)


def patch_failure_report(patches: DataFrame, applied: DataFrame, failures: DataFrame, days: int = 30) -> DataFrame:
    """How often a patch's servers failed, and for how long, in the ``days`` before and after each got it.

    (pid, software, servers, failures_before, failures_after, downtime_before, downtime_after).  The day of the patch itself
    counts in neither.  Patches and failures are never paired up: each server has running totals by day, and a period is the
    difference of two of them.
    """
    first = applied.groupBy("pid", "sid").agg(F.min("date").alias("date")).join(patches.select("pid", "software"), "pid")
    marks = {"before": (-1, -days - 1), "after": (days, 0)}  # the totals at the first day minus those at the second
    periods = F.array(*[
        F.struct(F.lit(period).alias("period"), F.date_add("date", shift).alias("day"), F.lit(sign).alias("sign"))
        for period, ends in marks.items()
        for shift, sign in zip(ends, (1, -1))
    ])
    asked = first.select("sid", "date").distinct().select("sid", "date", F.inline(periods))
    per_day = failures.groupBy("sid", F.to_date("ts").alias("day")).agg(F.count("*").alias("failures"), F.sum("downtime").alias("downtime"))
    history = per_day.unionByName(asked.select("sid", "day").distinct(), allowMissingColumns=True)
    history = history.groupBy("sid", "day").agg(F.sum("failures").alias("failures"), F.sum("downtime").alias("downtime"))
    for measure in ("failures", "downtime"):
        history = running(history, "sid", "day", F.year("day"), measure, f"all_{measure}")
    sums = [
        F.sum(F.when(F.col("period") == period, F.col("sign") * F.col(f"all_{measure}")).otherwise(0)).alias(f"{measure}_{period}")
        for measure in ("failures", "downtime")
        for period in marks
    ]
    around = asked.join(history, ["sid", "day"]).groupBy("sid", "date").agg(*sums)
    totals = [F.sum(c).alias(c) for c in around.columns[2:]]
    return first.join(around, ["sid", "date"]).groupBy("pid", "software").agg(F.count("*").alias("servers"), *totals)


def failure_totals_by_place(failures: DataFrame, servers: DataFrame, data_centers: DataFrame) -> DataFrame:
    """Failures, minutes of downtime and failed servers per data centre, city, country and continent, and in all.

    A total has null in the columns below its level.  Failures are summed up per server first; those whose server or
    data centre isn't listed count nowhere.
    """
    per_server = failures.groupBy("sid").agg(F.count("*").alias("failures"), F.sum("downtime").alias("downtime"))
    placed = per_server.join(servers.select("sid", "dc_id"), "sid").join(data_centers, "dc_id")
    return placed.rollup("continent", "country", "city", "dc_id").agg(
        F.sum("failures").alias("failures"), F.coalesce(F.sum("downtime"), F.lit(0)).alias("downtime"), F.count("*").alias("servers")
    )


def server_monthly_report(perf_log: DataFrame, failures: DataFrame, applied: DataFrame) -> DataFrame:
    """One row per server and month with load, failures, downtime and patches.

    Each log is summed up on its own first, so only one row per server and month of each is
    brought together.  Counts and downtime are 0 and loads null where a log has nothing.
    """

    def month(column: str):
        return F.to_date(F.date_trunc("month", column)).alias("month")

    load = perf_log.groupBy(F.col("vsid").alias("sid"), month("ts")).agg(
        F.count("*").alias("samples"), F.avg("cpu").alias("mean_cpu"), F.max("cpu").alias("max_cpu"), F.avg("ram").alias("mean_ram")
    )
    failed = failures.groupBy("sid", month("ts")).agg(F.count("*").alias("failures"), F.sum("downtime").alias("downtime"))
    patched = applied.groupBy("sid", month("date")).agg(F.count("*").alias("patches"))
    every = load.unionByName(failed, allowMissingColumns=True).unionByName(patched, allowMissingColumns=True)

    def only(name: str, zero: bool = False):
        value = F.max(name)  # one log alone has the column
        return (F.coalesce(value, F.lit(0)) if zero else value).alias(name)

    return every.groupBy("sid", "month").agg(
        only("samples", True), only("mean_cpu"), only("max_cpu"), only("mean_ram"),
        only("failures", True), only("downtime", True), only("patches", True),
    )


def server_months_from_logs(spark: SparkSession, folders: dict[str, str], out_dir: str) -> DataFrame:
    """The monthly report from folders of headerless logs, named as in ``delimited.LOGS``.

    The report is written to ``out_dir/report``, malformed lines with their log's name to
    ``out_dir/quarantine``.
    """
    use_utc(spark)
    tables, bad = [], None
    for name in ("perf_log", "server_failures", "applied_patches"):
        good, malformed = ingest_log(spark, folders[name], name, f"{out_dir}/{name}")
        tables.append(good)
        bad = malformed if bad is None else bad.union(malformed)
    write_table(bad, f"{out_dir}/quarantine")
    write_table(server_monthly_report(*tables), f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


# A summary holds about this many values on each of its levels; quantiles are off by 0.25% of the samples at most in
# 99 of 100 cases.
SUMMARY_SIZE = 2000


def write_load_summaries(perf_log: DataFrame, path: str) -> None:
    """One mergeable summary of CPU load per server and month, in a folder per month.

    A month that is written again replaces its folder only, so closed months are never read again.
    """
    month = F.date_format("ts", "yyyy-MM").alias("month")
    summaries = perf_log.groupBy("vsid", month).agg(
        F.count("*").alias("samples"), F.kll_sketch_agg_double(F.col("cpu").cast("double"), F.lit(SUMMARY_SIZE)).alias("load")
    )
    summaries.write.partitionBy("month").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def load_quantiles(spark: SparkSession, path: str, first: str, last: str) -> DataFrame:
    """(vsid, samples, p50, p90, p99) of CPU load from month ``first`` to ``last`` ("2018-03"), out of stored summaries."""
    stored = spark.read.schema("vsid long, samples long, load binary, month string").parquet(path)
    merged = stored.filter(F.col("month").between(first, last)).groupBy("vsid").agg(
        F.sum("samples").alias("samples"), F.kll_merge_agg_double("load").alias("load")
    )
    quantiles = [F.kll_sketch_get_quantile_double("load", F.lit(q)).alias(f"p{round(100 * q)}") for q in (0.5, 0.9, 0.99)]
    return merged.select("vsid", "samples", *quantiles)


# --- energy --------------------------------------------------------------------


def rising_high_consumption(energy: DataFrame, high: int = 1000, earlier: int = 2020, later: int = 2021) -> DataFrame:
    """Data centres with more readings above ``high`` kWh in ``later`` than in ``earlier``."""
    rows = energy.filter(in_years(energy, "date", earlier, later) & (F.col("kwh") > high))
    year = F.year("date")
    return (
        rows.groupBy("dc_id")
        .agg(count_when(year == later).alias("_late"), count_when(year == earlier).alias("_early"))
        .filter(F.col("_late") > F.col("_early"))
        .select("dc_id")
    )


def widespread_high_consumption_days(energy: DataFrame, high: int = 1000, share: float = 0.9) -> DataFrame:
    """Dates on which at least ``share`` of the (non-null) readings are at least ``high`` kWh."""
    return (
        energy.filter(F.col("kwh").isNotNull())
        .groupBy("date")
        .agg(count_when(F.col("kwh") >= high).alias("_h"), F.count("*").alias("_t"))
        .filter(exceeds_share(F.col("_h"), F.col("_t"), share, strict=False))
        .select("date")
    )


def leading_continent(data_centers: DataFrame, energy: DataFrame, year: int = 2021) -> DataFrame:
    """The continent with both the most data centres and the highest consumption per centre in the year.

    Continents without readings in the year are left out; centres without
    readings still count in their continent's divisor.  Empty when no
    continent holds both maxima; if several hold both, the first name in
    binary order is returned.  ``data_centers`` is a small dimension.
    """
    per_centre = (
        energy.filter(in_years(energy, "date", year))
        .groupBy("dc_id")
        .agg(F.sum("kwh").alias("_kwh"), F.count("*").alias("_r"))
    )
    per_continent = (
        data_centers.select("dc_id", "continent")
        .join(per_centre, "dc_id", "left")
        .groupBy("continent")
        .agg(F.count("*").alias("_c"), F.coalesce(F.sum("_kwh"), F.lit(0)).alias("_total"), F.sum("_r").alias("_r"))
        .filter(F.col("_r") > 0)
        .withColumn("_mean", F.col("_total") / F.col("_c"))
    ).checkpoint()  # a few rows, used three times
    best_c = per_continent.select(F.max("_c")).scalar()
    best_mean = per_continent.select(F.max("_mean")).scalar()
    leaders = per_continent.filter((F.col("_c") == best_c) & (F.col("_mean") == best_mean))
    return top_k(leaders, 1, [F.asc("continent")]).select("continent")


# --- robots --------------------------------------------------------------------


def robots_with_fault(failures: DataFrame, code="FCode122") -> DataFrame:
    """One row: the number of distinct robots that reported ``code``."""
    return failures.filter(F.col("code") == F.lit(code)).agg(F.count_distinct("rid").alias("n"))


def plants_with_failing_robot(
    robots: DataFrame, failures: DataFrame, year: int = 2020, min_failures: int = 50
) -> DataFrame:
    """Plants with a robot that failed at least ``min_failures`` times in the year."""
    failing = (
        failures.filter(in_years(failures, "ts", year))
        .groupBy("rid")
        .count()
        .filter(F.col("count") >= min_failures)
        .select("rid")
    )
    return robots.join(failing, "rid", "left_semi").select("plant_id").distinct()


def faulty_robots_per_plant(plants: DataFrame, robots: DataFrame, failures: DataFrame, year: int = 2020) -> DataFrame:
    """For every plant, the number of its robots with a failure in the year (0 included)."""
    failed = failures.filter(in_years(failures, "ts", year)).select("rid").distinct()
    counts = robots.join(failed, "rid", "left_semi").groupBy("plant_id").agg(F.count("*").alias("n"))
    return (
        plants.select("plant_id")
        .distinct()
        .join(counts, "plant_id", "full")
        .select("plant_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


# --- writers -------------------------------------------------------------------------


def write_overloaded_servers(servers: DataFrame, path: str) -> None:
    """One vsid per text line."""
    write_lines(servers, path, ["vsid"])


def write_busy_server_hours(hours: DataFrame, path: str) -> None:
    """``vsid TAB hour`` lines."""
    write_lines(hours, path, ["vsid", "hour"])


def write_most_patched_os(os_name: DataFrame, path: str) -> None:
    """The single operating system name as one text line (no line when the range has no patch)."""
    write_lines(os_name.coalesce(1), path, ["os"])


# --- jobs over a data folder -------------------------------------------------------


def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, base, n) for n in names]


def overloaded_servers_job(spark: SparkSession, base: str, **params) -> DataFrame:
    found = overloaded_servers(*_tables(spark, base, "perf_log"), **params)
    return deliver(found, "overloaded-servers", write_overloaded_servers)


def busy_server_hours_job(spark: SparkSession, base: str, cpu_thr: float = 50.0, ram_thr: float = 50.0) -> DataFrame:
    found = busy_server_hours(*_tables(spark, base, "perf_log"), cpu_thr=cpu_thr, ram_thr=ram_thr)
    return deliver(found, "busy-server-hours", write_busy_server_hours)


def unbalanced_server_days_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return unbalanced_server_days(*_tables(spark, base, "perf_log"), **params)


def servers_with_both_failures_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return servers_with_both_failures(*_tables(spark, base, "server_failures"), **params)


def failure_prone_datacenters_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return failure_prone_datacenters(*_tables(spark, base, "server_failures", "servers"), **params)


def chronically_failing_servers_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return chronically_failing_servers(*_tables(spark, base, "server_failures"), **params)


def apps_with_more_patches_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return apps_with_more_patches(*_tables(spark, base, "patches"), **params)


def monthly_patch_leader_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return monthly_patch_leader(*_tables(spark, base, "patches"), **params)


def heavily_patched_servers_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return heavily_patched_servers(*_tables(spark, base, "applied_patches"), **params)


def patch_decline_servers_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return patch_decline_servers(*_tables(spark, base, "servers", "applied_patches"), **params)


def lightly_patched_servers_job(spark: SparkSession, base: str, mode: str = "any") -> DataFrame:
    found = lightly_patched_servers(*_tables(spark, base, "servers", "applied_patches"), mode=mode)
    found = deliver(found, "lightly-patched", lambda rows, path: write_lines(rows, path, ["sid", "model"]))
    print(f"distinct models: {distinct_models(found).first()[0]}")
    return found


def most_patched_os_job(spark: SparkSession, base: str, **params) -> DataFrame:
    found = most_patched_os(*_tables(spark, base, "patches"), **params)
    return deliver(found, "most-patched-os", write_most_patched_os)


def patch_rollout_times_job(spark: SparkSession, base: str) -> DataFrame:
    return patch_rollout_times(*_tables(spark, base, "patches", "applied_patches"))


def patch_before_failure_job(spark: SparkSession, base: str) -> DataFrame:
    return patch_before_failure(*_tables(spark, base, "server_failures", "applied_patches", "patches"))


def patch_failure_report_job(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    return patch_failure_report(*_tables(spark, base, "patches", "applied_patches", "server_failures"), days)


def failure_totals_by_place_job(spark: SparkSession, base: str) -> DataFrame:
    return failure_totals_by_place(*_tables(spark, base, "server_failures", "servers", "data_centers"))


def monthly_load_quantiles_job(spark: SparkSession, base: str, first: str = "2018-03", last: str = "2018-07") -> DataFrame:
    """Store the monthly summaries of the performance log, then answer the span from them."""
    path = new_work_dir(spark, "load-summaries")
    write_load_summaries(*_tables(spark, base, "perf_log"), path)
    return load_quantiles(spark, path, first, last)


def release_day_patches_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return release_day_patches(*_tables(spark, base, "patches", "applied_patches"), **params)


def months_without_patches_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return months_without_patches(*_tables(spark, base, "servers", "applied_patches"), **params)


def rising_high_consumption_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return rising_high_consumption(*_tables(spark, base, "energy_readings"), **params)


def widespread_high_consumption_days_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return widespread_high_consumption_days(*_tables(spark, base, "energy_readings"), **params)


def leading_continent_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return leading_continent(*_tables(spark, base, "data_centers", "energy_readings"), **params)


# --- SQL statements of the same results (DuckDB dialect), used to check the plans ---------

_MAY_2018 = "timezone('UTC', ts) >= TIMESTAMP '2018-05-01' AND timezone('UTC', ts) < TIMESTAMP '2018-06-01'"

OVERLOADED_SERVERS_SQL = f"""
SELECT vsid FROM perf_log
WHERE {_MAY_2018} AND hour(timezone('UTC', ts)) BETWEEN 9 AND 17 AND cpu > 99.8
GROUP BY vsid HAVING count(*) >= 10000
"""

BUSY_SERVER_HOURS_SQL = f"""
SELECT vsid, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour FROM perf_log
WHERE {_MAY_2018}
GROUP BY 1, 2 HAVING avg(cpu) > 50 AND avg(ram) > 50
"""

UNBALANCED_SERVER_DAYS_SQL = f"""
WITH h AS (
  SELECT vsid, CAST(timezone('UTC', ts) AS DATE) AS date, hour(timezone('UTC', ts)) AS hr, max(cpu) AS peak
  FROM perf_log WHERE {_MAY_2018} GROUP BY 1, 2, 3)
SELECT vsid, date FROM h GROUP BY 1, 2
HAVING count(*) FILTER (WHERE peak > 90) >= 8 AND count(*) FILTER (WHERE peak < 10) >= 8
"""

SERVERS_WITH_BOTH_FAILURES_SQL = """
SELECT sid FROM server_failures
WHERE timezone('UTC', ts) >= TIMESTAMP '2016-04-01' AND timezone('UTC', ts) < TIMESTAMP '2016-05-01'
GROUP BY sid
HAVING count(*) FILTER (WHERE failure_type = 'RAM') > 0 AND count(*) FILTER (WHERE failure_type = 'hard_drive') > 0
"""

FAILURE_PRONE_DATACENTERS_SQL = """
SELECT s.dc_id, count(*) AS n FROM server_failures f JOIN servers s ON f.sid = s.sid
WHERE year(timezone('UTC', f.ts)) = 2017
GROUP BY s.dc_id HAVING count(*) >= 365
"""

CHRONICALLY_FAILING_SERVERS_SQL = """
WITH m AS (
  SELECT sid, month(timezone('UTC', ts)) AS mo, count(*) AS n, sum(downtime) AS d
  FROM server_failures WHERE year(timezone('UTC', ts)) = 2017 GROUP BY 1, 2)
SELECT sid FROM m GROUP BY sid HAVING count(*) FILTER (WHERE n >= 2) = 12 AND sum(d) > 1440
"""

APPS_WITH_MORE_PATCHES_SQL = """
SELECT software FROM patches GROUP BY software
HAVING count(*) FILTER (WHERE year(release_date) = 2018) > count(*) FILTER (WHERE year(release_date) = 2017)
"""

MONTHLY_PATCH_LEADER_SQL = """
WITH m AS (
  SELECT CAST(month(release_date) AS INTEGER) AS month,
         count(*) FILTER (WHERE software = 'Windows 10') AS w,
         count(*) FILTER (WHERE software = 'Ubuntu 18.04') AS u
  FROM patches WHERE year(release_date) = 2017 GROUP BY 1)
SELECT month, CASE WHEN w > u THEN 'W' ELSE 'U' END AS leader FROM m WHERE w <> u
"""

HEAVILY_PATCHED_SERVERS_SQL = """
SELECT sid FROM applied_patches GROUP BY sid
HAVING count(*) FILTER (WHERE year(date) = 2017) >= 30 OR count(*) FILTER (WHERE year(date) = 2018) >= 30
"""

PATCH_DECLINE_SERVERS_SQL = """
WITH c AS (
  SELECT sid, count(*) FILTER (WHERE year(date) = 2018) AS c18, count(*) FILTER (WHERE year(date) = 2019) AS c19
  FROM applied_patches GROUP BY sid)
SELECT s.sid, s.model FROM servers s JOIN c ON s.sid = c.sid WHERE c.c19 < 0.5 * c.c18
"""

LIGHTLY_PATCHED_SERVERS_SQL = """
WITH d AS (SELECT sid, date, count(*) AS n FROM applied_patches GROUP BY 1, 2),
ok AS (SELECT sid, bool_or(n = 1) AS ok FROM d GROUP BY sid)
SELECT s.sid, s.model FROM servers s LEFT JOIN ok ON s.sid = ok.sid WHERE ok.ok IS NULL OR ok.ok
"""

MOST_PATCHED_OS_SQL = """
SELECT software AS os FROM patches
WHERE release_date BETWEEN DATE '2021-07-04' AND DATE '2022-07-03'
GROUP BY software ORDER BY count(*) DESC, software ASC LIMIT 1
"""

RELEASE_DAY_PATCHES_SQL = """
SELECT p.pid FROM patches p JOIN applied_patches a ON a.pid = p.pid AND a.date = p.release_date
WHERE p.software = 'Ubuntu 2' GROUP BY p.pid HAVING count(*) > 100
"""

MONTHS_WITHOUT_PATCHES_SQL = """
WITH m AS (SELECT sid, count(DISTINCT month(date)) AS n FROM applied_patches WHERE year(date) = 2021 GROUP BY sid)
SELECT s.sid, CAST(12 - coalesce(m.n, 0) AS INTEGER) AS n_months FROM servers s LEFT JOIN m ON s.sid = m.sid
"""

RISING_HIGH_CONSUMPTION_SQL = """
SELECT dc_id FROM energy_readings WHERE kwh > 1000 GROUP BY dc_id
HAVING count(*) FILTER (WHERE year(date) = 2021) > count(*) FILTER (WHERE year(date) = 2020)
"""

WIDESPREAD_HIGH_CONSUMPTION_DAYS_SQL = """
SELECT date FROM energy_readings WHERE kwh IS NOT NULL GROUP BY date
HAVING 10 * count(*) FILTER (WHERE kwh >= 1000) >= 9 * count(*)
"""

LEADING_CONTINENT_SQL = """
WITH e AS (SELECT dc_id, sum(kwh) AS kwh, count(*) AS r FROM energy_readings WHERE year(date) = 2021 GROUP BY dc_id),
c AS (
  SELECT d.continent, count(*) AS c, coalesce(sum(e.kwh), 0) AS total, sum(e.r) AS r
  FROM data_centers d LEFT JOIN e ON d.dc_id = e.dc_id GROUP BY d.continent),
k AS (SELECT continent, c, total / c AS mean FROM c WHERE r > 0)
SELECT continent FROM k WHERE c = (SELECT max(c) FROM k) AND mean = (SELECT max(mean) FROM k)
ORDER BY continent LIMIT 1
"""

PATCH_ROLLOUT_TIMES_SQL = """
WITH f AS (SELECT pid, sid, min(date) AS since FROM applied_patches GROUP BY 1, 2),
d AS (SELECT p.pid, p.software, date_diff('day', p.release_date, f.since) AS days FROM patches p JOIN f ON f.pid = p.pid)
SELECT pid, software, count(*) AS servers, min(days) AS first_days,
       quantile_disc(days, 0.5) AS half_days, quantile_disc(days, 0.9) AS most_days
FROM d GROUP BY 1, 2
"""

SERVER_MONTHLY_REPORT_SQL = """
WITH l AS (
  SELECT vsid AS sid, timezone('UTC', ts) AS t, 1 AS s, cpu, ram, 0 AS f, 0 AS down, 0 AS p FROM perf_log
  UNION ALL SELECT sid, timezone('UTC', ts), 0, NULL, NULL, 1, coalesce(downtime, 0), 0 FROM server_failures
  UNION ALL SELECT sid, date, 0, NULL, NULL, 0, 0, 1 FROM applied_patches)
SELECT sid, CAST(date_trunc('month', t) AS DATE) AS month, CAST(sum(s) AS BIGINT) AS samples,
       avg(cpu) AS mean_cpu, max(cpu) AS max_cpu, avg(ram) AS mean_ram,
       CAST(sum(f) AS BIGINT) AS failures, CAST(sum(down) AS BIGINT) AS downtime, CAST(sum(p) AS BIGINT) AS patches
FROM l GROUP BY 1, 2
"""

PATCH_BEFORE_FAILURE_SQL = """
WITH a AS (SELECT sid, date AS applied, max(pid) AS pid FROM applied_patches GROUP BY ALL),
f AS (SELECT *, CAST(ts AS DATE) AS date FROM server_failures)
SELECT f.sid, f.ts, f.failure_type, a.pid, a.applied, p.software, date_diff('day', a.applied, f.date) AS days
FROM f ASOF LEFT JOIN a ON f.sid = a.sid AND f.date > a.applied LEFT JOIN patches p ON p.pid = a.pid
"""

FAILURE_TOTALS_BY_PLACE_SQL = """
SELECT continent, country, city, dc_id, count(*) AS failures, CAST(coalesce(sum(downtime), 0) AS BIGINT) AS downtime, count(DISTINCT sid) AS servers
FROM server_failures JOIN servers USING (sid) JOIN data_centers USING (dc_id)
GROUP BY ROLLUP (continent, country, city, dc_id)
"""

PATCH_FAILURE_REPORT_SQL = """
WITH a AS (SELECT pid, sid, min(date) AS date FROM applied_patches GROUP BY ALL),
f AS (SELECT sid, date_diff('day', a.date, CAST(ts AS DATE)) AS d, downtime, pid FROM a JOIN server_failures USING (sid)),
n AS (
  SELECT pid, count(*) FILTER (WHERE d BETWEEN -30 AND -1) AS fb, count(*) FILTER (WHERE d BETWEEN 1 AND 30) AS fa,
    sum(downtime) FILTER (WHERE d BETWEEN -30 AND -1) AS db, sum(downtime) FILTER (WHERE d BETWEEN 1 AND 30) AS da FROM f GROUP BY 1)
SELECT pid, software, count(*) AS servers, coalesce(any_value(fb), 0), coalesce(any_value(fa), 0),
  CAST(coalesce(any_value(db), 0) AS BIGINT), CAST(coalesce(any_value(da), 0) AS BIGINT)
FROM a JOIN patches USING (pid) LEFT JOIN n USING (pid) GROUP BY pid, software
"""
