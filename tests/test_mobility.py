import glob
import math
import random
from xml.etree import ElementTree
from flowlab.plans import mobility as m
from flowlab.sources.sinks import write_kml
from tests.conftest import rows
from tests.helpers import duck_rows, spark_rows, ts

READING = "station long, ts timestamp, used_slots int, free_slots int"


def readings(spark, data):
    return spark.createDataFrame([(s, ts(t), u, f) for s, t, u, f in data], READING)


def test_criticality_ignores_faulty_and_null_readings(spark):
    # Monday 2024-01-01 08:xx: 2 full, 3 not full, one 0/0 reading and one with a null count.
    data = [(1, "2024-01-01 08:00:00", 5, 0), (1, "2024-01-01 08:10:00", 5, 0)]
    data += [(1, f"2024-01-01 08:{m:02d}:00", 3, 2) for m in (20, 30, 40)]
    data += [(1, "2024-01-01 08:50:00", 0, 0), (1, "2024-01-01 08:55:00", None, 0)]
    slots = m.slot_criticality(readings(spark, data))
    assert rows(slots) == [(1, "Mon", 8, 0.4)]
    # 0.4 is kept at or above the threshold, but not strictly above it.
    assert rows(m.most_critical_slot(slots)) == [(1, "Mon", 8, 0.4)]
    stations = spark.createDataFrame([(1, "a", 7.5, 45.0)], "id long, name string, longitude double, latitude double")
    assert m.critical_slot_report(slots, stations).count() == 0


def test_most_critical_slot_tie_rule(spark):
    slots = spark.createDataFrame(
        [(1, "Mon", 3, 0.5), (1, "Fri", 3, 0.5), (1, "Fri", 9, 0.5), (2, "Tue", 1, 0.3)],
        "station long, dayofweek string, hour int, criticality double",
    )
    assert rows(m.most_critical_slot(slots)) == [(1, "Fri", 3, 0.5)]


def test_report_order_and_unknown_stations(spark):
    slots = spark.createDataFrame(
        [(2, "Mon", 1, 0.9), (1, "Tue", 2, 0.9), (1, "Mon", 5, 0.9), (1, "Mon", 4, 0.9), (3, "Sun", 0, 1.0), (4, "Sun", 0, 1.0)],
        "station long, dayofweek string, hour int, criticality double",
    )
    stations = spark.createDataFrame(
        [(1, "a", 1.0, 2.0), (2, "b", None, None), (3, "c", 3.0, 4.0)],
        "id long, name string, longitude double, latitude double",
    )
    got = [tuple(r) for r in m.critical_slot_report(slots, stations).collect()]
    assert got == [
        (3, "Sun", 0, 3.0, 4.0, 1.0),
        (1, "Mon", 4, 1.0, 2.0, 0.9),
        (1, "Mon", 5, 1.0, 2.0, 0.9),
        (1, "Tue", 2, 1.0, 2.0, 0.9),
        (2, "Mon", 1, None, None, 0.9),
    ]
    report = m.station_availability_report(slots, stations)
    flags = {(r.station, r.dayofweek, r.hour): (r.best, r.reported) for r in report.collect()}
    assert flags[(4, "Sun", 0)] == (True, False)
    assert flags[(1, "Tue", 2)] == (True, True)
    assert flags[(1, "Mon", 4)] == (False, True)
    assert sum(1 for b, _ in flags.values() if b) == 4


def test_station_availability_written_once(spark, tmp_dir, sf001):
    from flowlab.sources.tables import read_table

    paths = m.write_station_availability(
        spark, read_table(spark, sf001, "station_readings"), read_table(spark, sf001, "stations"), tmp_dir + "/out"
    )
    slots = spark.read.parquet(paths["slots"])
    assert slots.count() == m.slot_criticality_job(spark, sf001).count()
    top = spark.read.text(paths["top_slots"])
    assert top.count() == m.most_critical_slot_job(spark, sf001).count()
    report = spark.read.option("header", True).csv(paths["report"])
    assert report.columns == ["station", "dayofweek", "hour", "longitude", "latitude", "criticality"]
    assert report.count() == m.critical_slot_report_job(spark, sf001).count()


def test_slot_queries_match_sql(spark, sf001):
    for job, sql in [
        (m.slot_criticality_job, m.SLOT_CRITICALITY_SQL),
        (m.most_critical_slot_job, m.MOST_CRITICAL_SLOT_SQL),
        (m.critical_slot_report_job, m.CRITICAL_SLOT_REPORT_SQL),
        (m.station_availability_report_job, m.STATION_AVAILABILITY_REPORT_SQL),
    ]:
        assert spark_rows(job(spark, sf001)) == duck_rows(sf001, sql)


def test_report_is_returned_in_order(spark, sf001):
    got = [(-r.criticality, r.station, r.dayofweek, r.hour) for r in m.critical_slot_report_job(spark, sf001).collect()]
    assert got == sorted(got)


POI = "city string, country int, category int, subcategory string"


def test_museum_mean_counts_cities_without_museums(spark):
    data = [("a", 0, 0, "x")] + [("b", 0, 0, "museum")] * 2 + [("c", 0, 0, "museum")] * 3 + [("d", 1, 0, "museum")] * 9
    pois = spark.createDataFrame(data, POI)
    assert rows(m.above_average_museum_cities(pois, country=0)) == [("b",), ("c",)]


def test_taxi_and_tourist_cities(spark):
    data = [("a", 0, 0, "Taxi"), ("b", 0, 0, "Taxi"), ("b", 0, 0, "Busstop"), ("c", 0, 0, "taxi"), ("d", 1, 0, "Taxi")]
    pois = spark.createDataFrame(data, POI)
    assert rows(m.taxi_only_cities(pois, country=0)) == [("a",)]
    data = [("a", 0, 0, "museum")] * 2 + [("a", 0, 0, "x")] * 2 + [("b", 0, 0, "museum")] * 1 + [("b", 0, 0, "x")] * 4
    pois = spark.createDataFrame(data, POI)
    assert rows(m.tourist_cities(pois, country=0, category=0, min_pois=3, min_museums=2)) == [("a",)]


def test_bicycles(spark):
    bikes = spark.createDataFrame(
        [(1, "M1", 10, "IT"), (2, "M1", 10, "IT"), (3, "M1", 20, "IT"), (4, "M2", 20, "IT"), (5, "M9", 30, "FR")],
        "bid long, manufacturer string, city long, country string",
    )
    assert rows(m.single_manufacturer_cities(bikes, "IT")) == [(10, "M1")]
    # Bike 1 fails 21 times in 2018, bike 3 never: city 20 of never-failed bicycles passes.
    fails = spark.createDataFrame(
        [(ts("2018-03-01 10:00:00"), 1, "wheel")] * 21 + [(ts("2017-03-01 10:00:00"), 4, "wheel")] * 30,
        "ts timestamp, bid long, component string",
    )
    assert rows(m.reliable_cities(bikes, fails)) == [(20,), (30,)]
    assert rows(m.repeat_wheel_failures(fails)) == [(1,)]


def test_map_is_one_kml_file(spark, tmp_dir):
    slots = spark.createDataFrame(
        [(1, "Mon", 8, 0.9), (2, "Mon", 8, 0.4), (3, "Mon", 8, 0.1), (4, "Mon", 8, 0.0), (5, "Sun", 1, 0.5)],
        "station long, dayofweek string, hour int, criticality double",
    )
    names = {1: ' A & "B" <c>, \\d ', 2: "two\nlines\x02", 3: "c", 4: "d", 5: None}
    places = {1: (0.0, 0.0), 2: (0.0, 1.0), 3: (0.0, 3.0), 4: (0.0, None), 5: (9.0, 9.0)}
    stations = spark.createDataFrame(
        [(k, names[k], *places[k]) for k in names], "id long, name string, longitude double, latitude double"
    )
    found = m.critical_station_map(slots, stations)
    assert [(r[0], r.alternative) for r in sorted(found.collect())] == [(1, 3), (2, 3), (5, None)]
    write_kml(found, f"{tmp_dir}/map")
    (file,) = glob.glob(f"{tmp_dir}/map/*.kml")
    kml = "{http://www.opengis.net/kml/2.2}"
    marks = ElementTree.parse(file).getroot().findall(f"{kml}Document/{kml}Placemark")
    assert [x.findtext(f"{kml}name") for x in marks] == [names[1], "two\nlines", ""]
    assert marks[1].findtext(f"{kml}Point/{kml}coordinates") == "0.0,1.0"
