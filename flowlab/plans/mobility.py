"""Bike-station availability, points of interest and bicycle reliability.

Station readings are (station, ts, used_slots, free_slots).  A reading is
valid when both counts are present and not both zero (a zero/zero reading is a
faulty sensor).  A weekly slot is the UTC weekday name and hour of a reading;
its criticality is the share of valid readings that found no free slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.operators.aggregates import best_per_group, count_when, single_value_groups
from flowlab.operators.nearest import nearest_in_group
from flowlab.operators.timelines import running
from flowlab.session import new_work_dir, use_utc
from flowlab.functions.time import bound, in_month, in_years, month_start, weekday_name
from flowlab.sources.delimited import read_register_tsv, read_stations_tsv
from flowlab.sources.tables import read_table
from flowlab.sources.sinks import deliver, store, write_csv, write_kml, write_lines, write_table

SLOT_KEYS = ["station", "dayofweek", "hour"]


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings with both counts present and not both zero."""
    used, free = F.col("used_slots"), F.col("free_slots")
    return readings.filter(used.isNotNull() & free.isNotNull() & ~((used == 0) & (free == 0)))


def slot_criticality(readings: DataFrame) -> DataFrame:
    """Per (station, weekday, hour): share of valid readings with ``free_slots == 0``."""
    slots = valid_readings(readings).select(
        F.col("station"),
        weekday_name("ts").alias("dayofweek"),
        F.hour("ts").alias("hour"),
        (F.col("free_slots") == 0).alias("_full"),
    )
    return slots.groupBy(*SLOT_KEYS).agg(
        (count_when(F.col("_full")) / F.count("*")).cast("double").alias("criticality")
    )


def most_critical_slot(slots: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Each station's most critical slot among slots with criticality >= threshold.

    Ties go to the smallest hour, then to the weekday name first in binary order.
    """
    qualifying = slots.filter(F.col("criticality") >= F.lit(threshold))
    return best_per_group(
        qualifying,
        ["station"],
        [-F.col("criticality"), F.col("hour"), F.col("dayofweek")],
        ["dayofweek", "hour", "criticality"],
    ).select("station", "dayofweek", "hour", "criticality")


def report_order() -> list:
    """Criticality descending, then station, weekday name (binary order) and hour."""
    return [F.desc("criticality"), F.asc("station"), F.asc("dayofweek"), F.asc("hour")]


def critical_slot_report(slots: DataFrame, stations: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Slots with criticality > threshold, with the station's coordinates, sorted for a map layer."""
    coords = stations.select(F.col("id").alias("station"), "longitude", "latitude")
    return (
        slots.filter(F.col("criticality") > F.lit(threshold))
        .join(coords, "station", "inner")
        .select("station", "dayofweek", "hour", "longitude", "latitude", "criticality")
        .orderBy(*report_order())
    )


def station_availability_report(slots: DataFrame, stations: DataFrame, threshold: float = 0.4) -> DataFrame:
    """All slots, flagged with ``best`` (the station's top slot) and ``reported`` (on the map layer)."""
    best = most_critical_slot(slots, threshold).select(
        "station", F.col("dayofweek").alias("_bd"), F.col("hour").alias("_bh")
    )
    coords = stations.select(F.col("id").alias("station"), "longitude", "latitude", F.lit(True).alias("_known"))
    joined = slots.join(best, "station", "left").join(coords, "station", "left")
    is_best = F.coalesce((F.col("dayofweek") == F.col("_bd")) & (F.col("hour") == F.col("_bh")), F.lit(False))
    reported = (F.col("criticality") > F.lit(threshold)) & F.col("_known").isNotNull()
    return joined.select(
        *SLOT_KEYS, "criticality", is_best.alias("best"), reported.alias("reported"), "longitude", "latitude"
    )


def longest_full_spells(readings: DataFrame) -> DataFrame:
    """(station, readings, first_ts, last_ts): each station's longest run of valid readings that found no free slot.

    Readings of one moment count as one, which is full if all of them are.  A run is known by the last moment with
    free slots ahead of it, so that runs of any length are summed up in parts.  The earliest of equal runs counts.
    """
    moments = valid_readings(readings).groupBy("station", "ts").agg(F.bool_and(F.col("free_slots") == 0).alias("full"))
    moments = moments.withColumn("free_at", F.when(~F.col("full"), F.col("ts")))
    known = running(moments, "station", "ts", F.to_date("ts"), "free_at", "since", total="max")
    spells = known.filter("full").groupBy("station", "since").agg(
        F.count("*").alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return best_per_group(spells, ["station"], [-F.col("readings"), F.col("first_ts")], ["readings", "first_ts", "last_ts"])


def classified_readings(readings: DataFrame) -> DataFrame:
    """Each different reading once, with its number of ``copies`` and its ``state``: clean, faulty or conflicting.

    A reading is faulty if a count is missing or both are 0, and conflicting if its station has another one
    at the same time that isn't faulty either.
    """
    once = readings.groupBy("station", "ts", "used_slots", "free_slots").agg(F.count("*").alias("copies"))
    used, free = F.col("used_slots"), F.col("free_slots")
    faulty = used.isNull() | free.isNull() | ((used == 0) & (free == 0))
    rivals = F.count_if(~faulty).over(Window.partitionBy("station", "ts"))
    return once.withColumn("state", F.when(faulty, "faulty").when(rivals > 1, "conflicting").otherwise("clean"))


def station_reading_audit(classified: DataFrame) -> DataFrame:
    """(station, date, total, clean, repeated, faulty, conflicting): the readings of each station and day by what became of them."""
    states = [F.count_if(F.col("state") == s).alias(s) for s in ("clean", "faulty", "conflicting")]
    counts = classified.groupBy("station", F.to_date("ts").alias("date")).agg(F.sum("copies").alias("total"), *states, F.count("*").alias("once"))
    return counts.select("station", "date", "total", "clean", (F.col("total") - F.col("once")).alias("repeated"), "faulty", "conflicting")


def write_station_reading_audit(readings: DataFrame, out_dir: str) -> DataFrame:
    """Write ``clean`` (one reading per station and time) and ``quarantine`` (the others, with their ``reason``), and return the audit."""
    classified = store(classified_readings(readings), "classified-readings")
    write_table(classified.filter("state = 'clean'").drop("state", "copies"), f"{out_dir}/clean")
    write_table(classified.filter("state <> 'clean'").withColumnRenamed("state", "reason"), f"{out_dir}/quarantine")
    return station_reading_audit(classified)


# Readings that a more general mean counts for when a more special one is formed.
PRIOR_READINGS = 20


def free_slot_forecast(readings: DataFrame, year: int = 2023, month: int = 8) -> DataFrame:
    """The free share of each weekly slot with valid readings in a month, forecast from the readings before it.

    (station, dayofweek, hour, readings, actual, predicted, station_mean, squares).  A slot's earlier mean is drawn towards that of
    the same hour on all working days or all weekends, that one towards the station's mean, and this towards the mean of all
    readings, the more so the fewer readings it has.  ``station_mean`` is what the station's mean alone would forecast and ``squares``
    the sum of squared free shares, both for ``forecast_errors``.
    """
    valid = valid_readings(readings)
    share = F.col("free_slots") / (F.col("used_slots") + F.col("free_slots"))
    day = weekday_name("ts")
    shares = valid.select("station", "ts", day.alias("dayofweek"), F.hour("ts").alias("hour"), day.isin("Sat", "Sun").alias("weekend"), share.alias("share"))
    asked = shares.filter(in_month(valid, "ts", year, month)).groupBy(*SLOT_KEYS, "weekend").agg(
        F.count("*").alias("readings"), F.avg("share").alias("actual"), F.sum(F.col("share") * F.col("share")).alias("squares")
    )
    earlier = shares.filter(F.col("ts") < bound(valid, "ts", month_start(year, month)))
    slots = store(earlier.groupBy(*SLOT_KEYS, "weekend").agg(F.count("*").alias("n"), F.sum("share").alias("total")), "earlier-slots")
    everywhere = slots.agg(F.sum("total") / F.sum("n")).first()[0]
    predicted = F.lit(0.5 if everywhere is None else everywhere)
    for k, by in enumerate((["station"], ["station", "weekend", "hour"], SLOT_KEYS)):
        sums = slots.groupBy(*by).agg(F.sum("n").alias(f"n{k}"), F.sum("total").alias(f"total{k}"))
        asked = asked.join(sums, by, "left")
        known = F.coalesce(f"total{k}", F.lit(0.0)), F.coalesce(f"n{k}", F.lit(0))
        if k == 0:
            station_mean = F.coalesce(F.col("total0") / F.col("n0"), predicted)
        predicted = (known[0] + PRIOR_READINGS * predicted) / (known[1] + PRIOR_READINGS)
    return asked.select(*SLOT_KEYS, "readings", "actual", predicted.alias("predicted"), station_mean.alias("station_mean"), "squares")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row (model, station_mean): root mean squared errors over all readings of the month."""

    def error(by: str):
        p, n = F.col(by), F.col("readings")
        return F.sqrt(F.sum(F.col("squares") - 2 * p * n * F.col("actual") + n * p * p) / F.sum(n))

    return forecast.agg(error("predicted").alias("model"), error("station_mean").alias("station_mean"))


def critical_station_map(slots: DataFrame, stations: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Each station's most critical slot, with the nearest station to use instead in that slot.

    An alternative has readings in the same weekday and hour and stays below ``threshold`` there;
    without one, ``alternative`` and ``distance_km`` are null.  Stations without both
    coordinates are neither mapped nor alternatives.  ``slots`` is read twice.
    """
    placed = stations.filter("longitude is not null and latitude is not null")
    placed = placed.select(F.col("id").alias("station"), "name", "longitude", "latitude")
    mapped = most_critical_slot(slots, threshold).join(placed, "station").checkpoint()
    below = slots.filter(F.col("criticality") < threshold).join(placed, "station")
    found = nearest_in_group(
        mapped.withColumnRenamed("station", "search"), below.withColumnRenamed("station", "point"), ["dayofweek", "hour"]
    )
    return mapped.join(found, mapped["station"] == found["search"], "left").select(
        "station", "name", "dayofweek", "hour", "criticality", "longitude", "latitude",
        F.col("nearest").alias("alternative"), "distance_km",
    )


def critical_station_map_from_files(
    spark: SparkSession, readings: str, stations: str, threshold: float = 0.4
) -> DataFrame:
    """The map from folders of tab-separated readings and stations, also written as a KML file."""
    use_utc(spark)
    slots = slot_criticality(read_register_tsv(spark, readings)).checkpoint()
    return deliver(critical_station_map(slots, read_stations_tsv(spark, stations), threshold), "station-map", write_kml)


def write_station_availability(
    spark: SparkSession, readings: DataFrame, stations: DataFrame, out_dir: str, threshold: float = 0.4
) -> dict[str, str]:
    """Clean and aggregate the readings once, then write the three deliverables.

    The slot table is written first and read back, so the readings are
    scanned once and the later outputs restart from a stored table, not from
    the raw readings, if an executor is lost.
    """
    out = out_dir.rstrip("/")
    paths = {"slots": f"{out}/slots", "top_slots": f"{out}/top_slots", "report": f"{out}/report"}
    write_table(slot_criticality(readings), paths["slots"])
    slots = spark.read.parquet(paths["slots"])
    write_top_slots(most_critical_slot(slots, threshold), paths["top_slots"])
    write_critical_slot_report(critical_slot_report(slots, stations, threshold), paths["report"])
    return paths


def write_top_slots(top: DataFrame, path: str) -> None:
    """``station TAB dayofweek TAB hour TAB criticality`` lines, one per station."""
    write_lines(top, path, ["station", "dayofweek", "hour", "criticality"])


def write_critical_slot_report(report: DataFrame, path: str) -> None:
    """The sorted report as CSV files with a header; part files follow the sort order."""
    write_csv(report, path)


# Points of interest: (city, country, category, subcategory).


def tourist_cities(
    pois: DataFrame,
    country="Italy",
    category="tourism",
    min_pois: int = 1000,
    museum="museum",
    min_museums: int = 20,
) -> DataFrame:
    """Cities with more than ``min_pois`` POIs of the category, at least ``min_museums`` of them museums."""
    rows = pois.filter((F.col("country") == F.lit(country)) & (F.col("category") == F.lit(category)))
    return (
        rows.groupBy("city")
        .agg(F.count("*").alias("_t"), count_when(F.col("subcategory") == F.lit(museum)).alias("_m"))
        .filter((F.col("_t") > min_pois) & (F.col("_m") >= min_museums))
        .select("city")
    )


def taxi_only_cities(pois: DataFrame, country="Italy", has="Taxi", lacks="Busstop") -> DataFrame:
    """Cities with at least one POI of subcategory ``has`` and none of ``lacks``."""
    rows = pois.filter(F.col("country") == F.lit(country))
    return (
        rows.groupBy("city")
        .agg(
            count_when(F.col("subcategory") == F.lit(has)).alias("_has"),
            count_when(F.col("subcategory") == F.lit(lacks)).alias("_lacks"),
        )
        .filter((F.col("_has") > 0) & (F.col("_lacks") == 0))
        .select("city")
    )


def above_average_museum_cities(pois: DataFrame, country="Italy", museum="museum") -> DataFrame:
    """Cities of the country with more museums than the mean over all its cities (zeros included).

    ``m > total / cities`` is tested exactly as ``m * cities > total``.
    """
    per_city = (
        pois.filter(F.col("country") == F.lit(country))
        .groupBy("city")
        .agg(count_when(F.col("subcategory") == F.lit(museum)).alias("_m"))
    )
    totals = per_city.agg(F.count("*").alias("_c"), F.sum("_m").alias("_s"))
    return per_city.filter(F.col("_m") * totals.select("_c").scalar() > totals.select("_s").scalar()).select("city")


# Bicycles: (bid, manufacturer, city, country); failures: (ts, bid, component).


def single_manufacturer_cities(bicycles: DataFrame, country="Italy") -> DataFrame:
    """Cities of the country whose bicycles all come from one manufacturer, with that manufacturer."""
    return single_value_groups(bicycles.filter(F.col("country") == F.lit(country)), "city", "manufacturer")


def repeat_wheel_failures(failures: DataFrame, year: int = 2018, component="wheel", more_than: int = 2) -> DataFrame:
    """Bicycles with more than ``more_than`` failures of the component in some month of the year."""
    rows = failures.filter(in_years(failures, "ts", year) & (F.col("component") == F.lit(component)))
    return (
        rows.groupBy("bid", F.month("ts").alias("_month"))
        .count()
        .filter(F.col("count") > more_than)
        .select("bid")
        .distinct()
    )


def reliable_cities(bicycles: DataFrame, failures: DataFrame, year: int = 2018, limit: int = 20) -> DataFrame:
    """Cities where no bicycle failed more than ``limit`` times in the year; never-failed bicycles pass."""
    per_bike = failures.filter(in_years(failures, "ts", year)).groupBy("bid").agg(F.count("*").alias("_f"))
    return (
        bicycles.select("bid", "city")
        .join(per_bike, "bid", "left")
        .groupBy("city")
        .agg(F.max(F.coalesce(F.col("_f"), F.lit(0))).alias("_worst"))
        .filter(F.col("_worst") <= limit)
        .select("city")
    )


def reliable_cities_report(bicycles: DataFrame, failures: DataFrame, year: int = 2018, limit: int = 20) -> DataFrame:
    """The reliable cities, written as one text line each, with their number printed."""
    found = reliable_cities(bicycles, failures, year, limit)
    found = deliver(found, "reliable-cities", lambda rows, path: write_lines(rows, path, ["city"]))
    print(f"reliable cities: {count_rows(found).first()[0]}")
    return found


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One-row report of a result's size."""
    return df.agg(F.count("*").alias(name))


# Jobs over a data folder.


def _readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "station_readings")


def slot_criticality_job(spark: SparkSession, base: str) -> DataFrame:
    return slot_criticality(_readings(spark, base))


def most_critical_slot_job(spark: SparkSession, base: str, threshold: float = 0.4) -> DataFrame:
    top = most_critical_slot(slot_criticality(_readings(spark, base)), threshold)
    return deliver(top, "top-slots", write_top_slots)


def critical_slot_report_job(spark: SparkSession, base: str, threshold: float = 0.4) -> DataFrame:
    slots = slot_criticality(_readings(spark, base))
    report = critical_slot_report(slots, read_table(spark, base, "stations"), threshold)
    return deliver(report, "slot-report", write_critical_slot_report, report_order())


def longest_full_spells_job(spark: SparkSession, base: str) -> DataFrame:
    return longest_full_spells(_readings(spark, base))


def station_reading_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return write_station_reading_audit(_readings(spark, base), new_work_dir(spark, "reading-audit"))


def station_free_slot_forecast_job(spark: SparkSession, base: str, year: int = 2023, month: int = 8) -> DataFrame:
    """The forecast of a month; prints its error beside that of the station means."""
    forecast = store(free_slot_forecast(_readings(spark, base), year, month), "forecast")
    errors = forecast_errors(forecast).first()
    print(f"root mean squared error: {errors['model']}, by station means: {errors['station_mean']}")
    return forecast.select(*SLOT_KEYS, "readings", "actual", "predicted")


def station_availability_report_job(spark: SparkSession, base: str, threshold: float = 0.4) -> DataFrame:
    """Write the slot table, the top slots and the report from one pass over the readings, and
    return all slots with flags that say where each was written."""
    stations = read_table(spark, base, "stations")
    paths = write_station_availability(spark, _readings(spark, base), stations, new_work_dir(spark, "stations"), threshold)
    return station_availability_report(spark.read.parquet(paths["slots"]), stations, threshold)


# --- SQL statements of the same results (DuckDB dialect), used to check the plans ---------

SLOT_CRITICALITY_SQL = """
SELECT station,
       strftime(timezone('UTC', ts), '%a') AS dayofweek,
       CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour,
       CAST(count(*) FILTER (WHERE free_slots = 0) AS DOUBLE) / count(*) AS criticality
FROM station_readings
WHERE used_slots IS NOT NULL AND free_slots IS NOT NULL AND NOT (used_slots = 0 AND free_slots = 0)
GROUP BY 1, 2, 3
"""

MOST_CRITICAL_SLOT_SQL = f"""
WITH s AS ({SLOT_CRITICALITY_SQL})
SELECT station, dayofweek, hour, criticality FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY criticality DESC, hour, dayofweek) AS rn
  FROM s WHERE criticality >= 0.4)
WHERE rn = 1
"""

CRITICAL_SLOT_REPORT_SQL = f"""
WITH s AS ({SLOT_CRITICALITY_SQL})
SELECT s.station, s.dayofweek, s.hour, t.longitude, t.latitude, s.criticality
FROM s JOIN stations t ON t.id = s.station
WHERE s.criticality > 0.4
ORDER BY s.criticality DESC, s.station, s.dayofweek, s.hour
"""

STATION_AVAILABILITY_REPORT_SQL = f"""
WITH s AS ({SLOT_CRITICALITY_SQL}),
b AS ({MOST_CRITICAL_SLOT_SQL})
SELECT s.station, s.dayofweek, s.hour, s.criticality,
       b.station IS NOT NULL AS best,
       s.criticality > 0.4 AND t.id IS NOT NULL AS reported,
       t.longitude, t.latitude
FROM s
LEFT JOIN b ON b.station = s.station AND b.dayofweek = s.dayofweek AND b.hour = s.hour
LEFT JOIN stations t ON t.id = s.station
"""

CRITICAL_STATION_MAP_SQL = f"""
WITH s AS ({SLOT_CRITICALITY_SQL}),
p AS (SELECT * FROM stations WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
b AS (SELECT b.*, p.name, p.longitude, p.latitude FROM ({MOST_CRITICAL_SLOT_SQL}) b JOIN p ON p.id = b.station),
d AS (
  SELECT b.station, s.station AS alternative, 2 * 6371 * asin(sqrt(least(1,
           sin(radians(p.latitude - b.latitude) / 2) ** 2
           + cos(radians(b.latitude)) * cos(radians(p.latitude)) * sin(radians(p.longitude - b.longitude) / 2) ** 2
         ))) AS distance_km
  FROM b JOIN s ON s.dayofweek = b.dayofweek AND s.hour = b.hour AND s.criticality < 0.4 JOIN p ON p.id = s.station),
n AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance_km, alternative) AS rn FROM d)
SELECT b.station, b.name, b.dayofweek, b.hour, b.criticality, b.longitude, b.latitude, n.alternative, n.distance_km
FROM b LEFT JOIN n ON n.station = b.station AND n.rn = 1
"""

LONGEST_FULL_SPELLS_SQL = """
WITH m AS (
  SELECT station, ts, bool_and(free_slots = 0) AS is_full FROM station_readings
  WHERE used_slots IS NOT NULL AND free_slots IS NOT NULL AND NOT (used_slots = 0 AND free_slots = 0) GROUP BY ALL),
r AS (SELECT *, count(*) FILTER (WHERE NOT is_full) OVER (PARTITION BY station ORDER BY ts) AS run FROM m),
s AS (SELECT station, run, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts FROM r WHERE is_full GROUP BY ALL)
SELECT station, readings, timezone('UTC', first_ts) AS first_ts, timezone('UTC', last_ts) AS last_ts FROM s
QUALIFY row_number() OVER (PARTITION BY station ORDER BY readings DESC, s.first_ts) = 1
"""

STATION_READING_AUDIT_SQL = """
WITH o AS (SELECT station, ts, used_slots AS u, free_slots AS f, count(*) AS copies FROM station_readings GROUP BY ALL),
c AS (SELECT *, u IS NULL OR f IS NULL OR (u = 0 AND f = 0) AS faulty FROM o),
s AS (SELECT *, count(*) FILTER (WHERE NOT faulty) OVER (PARTITION BY station, ts) > 1 AS rivals FROM c)
SELECT station, CAST(ts AS DATE) AS date, CAST(sum(copies) AS BIGINT) AS total, count(*) FILTER (WHERE NOT faulty AND NOT rivals) AS clean,
  CAST(sum(copies) - count(*) AS BIGINT) AS repeated, count(*) FILTER (WHERE faulty) AS faulty, count(*) FILTER (WHERE NOT faulty AND rivals) AS conflicting
FROM s GROUP BY 1, 2
"""
