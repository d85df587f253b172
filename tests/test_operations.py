from flowlab.plans import operations as o
from tests.conftest import rows
from tests.helpers import d, duck_rows, spark_rows, ts

PERF = "ts timestamp, vsid long, cpu double, ram double"


def test_office_hours_boundaries(spark):
    data = [(ts(f"2018-05-02 {t}"), 7, 100.0, 1.0) for t in ("08:59:00", "09:00:00", "17:59:00", "18:00:00")]
    perf = spark.createDataFrame(data, PERF)
    assert rows(o.overloaded_servers(perf, min_samples=2)) == [(7,)]
    assert o.overloaded_servers(perf, min_samples=3).count() == 0


def test_busy_hours_need_ram(spark):
    data = [(ts("2018-05-02 10:00:00"), 1, 80.0, None), (ts("2018-05-03 11:00:00"), 2, 80.0, 90.0), (ts("2018-05-04 11:30:00"), 2, 80.0, None)]
    assert rows(o.busy_server_hours(spark.createDataFrame(data, PERF), 50, 50)) == [(2, 11)]


def test_unbalanced_days_count_hours_independently(spark):
    data = [(ts(f"2018-05-02 {h:02d}:00:00"), 1, 95.0, 1.0) for h in range(8)]
    data += [(ts(f"2018-05-02 {h:02d}:00:00"), 1, 5.0, 1.0) for h in range(8, 16)]
    data += [(ts(f"2018-05-03 {h:02d}:00:00"), 1, 95.0, 1.0) for h in range(8)]
    perf = spark.createDataFrame(data, PERF)
    assert rows(o.unbalanced_server_days(perf)) == [(1, d("2018-05-02"))]


FAIL = "ts timestamp, sid long, failure_type string, downtime int"


def test_chronic_failures_downtime_boundary(spark):
    data = []
    for sid, last in ((1, 60), (2, 61)):
        for month in range(1, 13):
            data += [(ts(f"2017-{month:02d}-05 10:00:00"), sid, "RAM", 60), (ts(f"2017-{month:02d}-06 10:00:00"), sid, "RAM", 60)]
        data[-1] = (data[-1][0], sid, "RAM", last)
    data.append((ts("2017-03-01 00:00:00"), 2, "fan", None))
    assert rows(o.chronically_failing_servers(spark.createDataFrame(data, FAIL))) == [(2,)]


def test_both_failure_types_exact_text(spark):
    data = [
        (ts("2016-04-02 10:00:00"), 1, "RAM", 1), (ts("2016-04-03 10:00:00"), 1, "hard_drive", 1),
        (ts("2016-04-02 10:00:00"), 2, " RAM", 1), (ts("2016-04-03 10:00:00"), 2, "hard_drive", 1),
        (ts("2016-04-02 10:00:00"), 3, "RAM", 1), (ts("2016-05-03 10:00:00"), 3, "hard_drive", 1),
    ]
    assert rows(o.servers_with_both_failures(spark.createDataFrame(data, FAIL))) == [(1,)]


SERVERS = "sid long, ip string, dc_id string, model string, os string"
APPLIED = "pid long, sid long, date date"


def test_lightly_patched_modes(spark):
    servers = spark.createDataFrame([(1, "ip", "DC", "m1", None), (2, "ip", "DC", None, None), (3, "ip", "DC", "m3", None)], SERVERS)
    applied = spark.createDataFrame(
        [(10, 1, d("2020-01-01")), (11, 1, d("2020-01-02"))] + [(12, 1, d("2020-01-03"))] * 3 + [(13, 3, d("2020-01-01"))] * 2,
        APPLIED,
    )
    anymode = o.lightly_patched_servers(servers, applied, "any")
    assert rows(anymode) == [(1, "m1"), (2, None)]
    assert rows(o.lightly_patched_servers(servers, applied, "all")) == [(2, None)]
    assert rows(o.distinct_models(anymode)) == [(1,)]


def test_months_without_patches_and_decline(spark):
    servers = spark.createDataFrame([(1, "ip", "DC", "m1", None), (2, "ip", "DC", "m2", None)], SERVERS)
    applied = spark.createDataFrame([(10, 1, d("2021-01-05")), (11, 1, d("2021-01-09")), (12, 9, d("2021-02-01"))], APPLIED)
    assert rows(o.months_without_patches(servers, applied)) == [(1, 11), (2, 12)]
    applied = spark.createDataFrame(
        [(1, 1, d("2018-03-01"))] * 4 + [(1, 1, d("2019-03-01"))] * 2 + [(1, 2, d("2018-03-01"))] * 4 + [(1, 2, d("2019-03-01"))]
        + [(1, 9, d("2018-03-01"))] * 4,
        APPLIED,
    )
    assert rows(o.patch_decline_servers(servers, applied)) == [(2, "m2")]


PATCHES = "pid long, release_date date, software string, description string"


def test_patch_counts(spark):
    patches = spark.createDataFrame(
        [(1, d("2017-01-03"), "Windows 10", None), (2, d("2017-01-04"), "Ubuntu 18.04", None),
         (3, d("2017-02-03"), "Windows 10", None), (4, d("2018-02-03"), "Windows 10", None),
         (5, d("2018-03-03"), "Windows 10", None), (8, d("2018-04-03"), "Windows 10", None), (6, d("2021-07-04"), "B", None), (7, d("2022-07-03"), "A", None)],
        PATCHES,
    )
    assert rows(o.monthly_patch_leader(patches)) == [(2, "W")]
    assert rows(o.apps_with_more_patches(patches)) == [("Windows 10",)]
    assert rows(o.most_patched_os(patches)) == [("A",)]
    applied = spark.createDataFrame([(7, 1, d("2022-07-03"))] * 101 + [(6, 1, d("2021-07-05"))] * 200, APPLIED)
    assert rows(o.release_day_patches(patches, applied, os="A")) == [(7,)]
    assert o.release_day_patches(patches, applied, os="B").count() == 0


ENERGY = "dc_id string, date date, kwh int"


def test_high_consumption_boundaries(spark):
    energy = spark.createDataFrame([("DC-1", d("2021-03-01"), 1000), ("DC-2", d("2021-03-02"), 1010), ("DC-2", d("2021-03-02"), None)], ENERGY)
    assert rows(o.rising_high_consumption(energy)) == [("DC-2",)]
    assert rows(o.widespread_high_consumption_days(energy)) == [(d("2021-03-01"),), (d("2021-03-02"),)]


def test_leading_continent_may_be_empty(spark):
    centres = spark.createDataFrame(
        [("A1", None, "c", "x", "Europe"), ("A2", None, "c", "x", "Europe"), ("B1", None, "c", "x", "Asia")],
        "dc_id string, company_id string, city string, country string, continent string",
    )
    energy = spark.createDataFrame([("A1", d("2021-01-01"), 100), ("B1", d("2021-01-01"), 100)], ENERGY)
    assert o.leading_continent(centres, energy).count() == 0
    energy = spark.createDataFrame([("A1", d("2021-01-01"), 300), ("B1", d("2021-01-01"), 100)], ENERGY)
    assert rows(o.leading_continent(centres, energy)) == [("Europe",)]


def test_faulty_robots_per_plant_keeps_empty_plants(spark):
    plants = spark.createDataFrame([(1,), (2,)], "plant_id int")
    robots = spark.createDataFrame([(10, 1), (11, 1), (12, 3)], "rid long, plant_id int")
    fails = spark.createDataFrame(
        [(10, "X", ts("2020-02-01 00:00:00")), (12, "X", ts("2020-03-01 00:00:00")), (11, "X", ts("2019-03-01 00:00:00"))],
        "rid long, code string, ts timestamp",
    )
    assert rows(o.faulty_robots_per_plant(plants, robots, fails)) == [(1, 1), (2, 0), (3, 1)]
    assert rows(o.robots_with_fault(fails, "X")) == [(3,)]
    assert rows(o.robots_with_fault(fails, "none")) == [(0,)]
    assert rows(o.plants_with_failing_robot(robots, fails, min_failures=1)) == [(1,), (3,)]


def test_operations_match_sql(spark, sf001):
    for job, sql in [
        (o.overloaded_servers_job, o.OVERLOADED_SERVERS_SQL),
        (o.busy_server_hours_job, o.BUSY_SERVER_HOURS_SQL),
        (o.unbalanced_server_days_job, o.UNBALANCED_SERVER_DAYS_SQL),
        (o.servers_with_both_failures_job, o.SERVERS_WITH_BOTH_FAILURES_SQL),
        (o.failure_prone_datacenters_job, o.FAILURE_PRONE_DATACENTERS_SQL),
        (o.chronically_failing_servers_job, o.CHRONICALLY_FAILING_SERVERS_SQL),
        (o.apps_with_more_patches_job, o.APPS_WITH_MORE_PATCHES_SQL),
        (o.monthly_patch_leader_job, o.MONTHLY_PATCH_LEADER_SQL),
        (o.heavily_patched_servers_job, o.HEAVILY_PATCHED_SERVERS_SQL),
        (o.patch_decline_servers_job, o.PATCH_DECLINE_SERVERS_SQL),
        (o.lightly_patched_servers_job, o.LIGHTLY_PATCHED_SERVERS_SQL),
        (o.most_patched_os_job, o.MOST_PATCHED_OS_SQL),
        (o.release_day_patches_job, o.RELEASE_DAY_PATCHES_SQL),
        (o.months_without_patches_job, o.MONTHS_WITHOUT_PATCHES_SQL),
        (o.rising_high_consumption_job, o.RISING_HIGH_CONSUMPTION_SQL),
        (o.widespread_high_consumption_days_job, o.WIDESPREAD_HIGH_CONSUMPTION_DAYS_SQL),
        (o.leading_continent_job, o.LEADING_CONTINENT_SQL),
    ]:
        assert spark_rows(job(spark, sf001)) == duck_rows(sf001, sql), job.__name__


def test_leading_continent_tie_gives_one_row(spark):
    centres = spark.createDataFrame(
        [("A1", None, "c", "x", "Europe"), ("B1", None, "c", "x", "Asia")],
        "dc_id string, company_id string, city string, country string, continent string",
    )
    energy = spark.createDataFrame([("A1", d("2021-01-01"), 100), ("B1", d("2021-01-01"), 100)], ENERGY)
    assert rows(o.leading_continent(centres, energy)) == [("Asia",)]
