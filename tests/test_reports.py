"""Charts, rules, rollouts, monthly server reports and their native logs, on small rows."""

from flowlab.plans import commerce, operations, reviews
from tests.helpers import d, ts


def test_yearly_chart_keeps_ties(spark):
    views = [("a", 9), ("b", 9), ("c", 7), ("d", 1)]
    rows = [(f"u{k}", mid, ts("2019-05-01 10:00:00")) for mid, n in views for k in range(n)]
    watched = spark.createDataFrame(rows + rows[:3], "username string, mid string, start_ts timestamp")
    chart = commerce.yearly_movie_chart(watched, places=3).collect()
    assert sorted(tuple(r) for r in chart) == [(2019, 1, "a", 9), (2019, 1, "b", 9), (2019, 3, "c", 7)]


def test_rules_are_judged_in_both_directions(spark):
    rows = [(u, "A") for u in range(4)] + [(u, "B") for u in range(2, 7)] + [(u, "C") for u in range(7, 10)]
    found = reviews.product_association_rules(spark.createDataFrame(rows + rows[:2], "user_id int, product_id string")).collect()
    assert [tuple(r) for r in found] == [("A", "B", 2, 0.5, 1.0)]


def test_rollout_days(spark):
    patches = spark.createDataFrame([(1, d("2020-01-01"), "os"), (2, d("2020-01-01"), None)], "pid long, release_date date, software string")
    applied = [(1, 1, "2020-01-01"), (1, 1, "2020-01-09"), (1, 2, "2020-01-03"), (1, 3, "2020-01-03"), (1, 4, "2020-02-10"), (3, 1, "2020-01-01")]
    applied = spark.createDataFrame([(p, s, d(x)) for p, s, x in applied], "pid long, sid long, date date")
    assert [tuple(r) for r in operations.patch_rollout_times(patches, applied).collect()] == [(1, "os", 4, 0, 2, 40)]


def test_monthly_report_from_logs(spark, tmp_dir):
    logs = {  # made up, with malformed lines at the end of each log
        "perf_log": ["2018/05/01,10:00,1,50.0,", "2018/05/31,23:59,1,70.5,8.0", "2018/05/01,10:00,1,x,8.0"],
        "server_failures": ["2018/05/02,01:00,1,RAM,5", "2018/05/02,01:00,1,RAM,", "2018/06/01,00:00,2,RAM,7", "2018/06/01,00:00,,RAM,7"],
        "applied_patches": ["7,1,2018/06/30", "7,1,2018/06/31", "7,1"],
    }
    for name, lines in logs.items():
        spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{tmp_dir}/{name}")
    found = operations.server_months_from_logs(spark, {name: f"{tmp_dir}/{name}" for name in logs}, f"{tmp_dir}/out")
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, d("2018-05-01"), 2, 60.25, 70.5, 8.0, 2, 5, 0),
        (1, d("2018-06-01"), 0, None, None, None, 0, 0, 1),
        (2, d("2018-06-01"), 0, None, None, None, 1, 7, 0),
    ]
    bad = spark.read.parquet(f"{tmp_dir}/out/quarantine").select("log", "raw").collect()
    assert sorted(tuple(r) for r in bad) == [
        ("applied_patches", "7,1"), ("applied_patches", "7,1,2018/06/31"),
        ("perf_log", logs["perf_log"][-1]), ("server_failures", logs["server_failures"][-1]),
    ]
