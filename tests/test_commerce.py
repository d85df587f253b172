from flowlab.plans import commerce as c
from tests.conftest import rows
from tests.helpers import d, duck_rows, spark_rows, ts

PRICES = "stock_id string, ts timestamp, price double"


def test_stable_days_need_the_next_calendar_day(spark):
    data = []
    for day in ("01", "02", "04"):
        data += [("S", ts(f"2017-03-{day} 10:00:00"), 10.0), ("S", ts(f"2017-03-{day} 11:00:00"), 11.0)]
    prices = spark.createDataFrame(data, PRICES)
    assert rows(c.stable_variation_days(prices)) == [("S", d("2017-03-01"))]


def test_peak_price_earliest_time_and_volatile_days(spark):
    data = [("GOOG", ts("2017-05-01 10:00:00"), 5.0), ("GOOG", ts("2017-04-01 10:00:00"), 5.0),
            ("GOOG", ts("2017-04-01 11:00:00"), None), ("GOOG", ts("2018-01-01 10:00:00"), 9.0),
            ("AAPL", ts("2017-01-01 10:00:00"), 99.0), ("GOOG", ts("2017-04-01 12:00:00"), 30.0)]
    prices = spark.createDataFrame(data, PRICES)
    assert rows(c.peak_price(prices)) == [(30.0, ts("2017-04-01 12:00:00"))]
    assert rows(c.volatile_day_counts(prices)) == [("GOOG", 1)]
    assert c.peak_price(prices, stock="NONE").count() == 0


ACTIONS = "user_id long, app_id long, ts timestamp, action string"


def test_new_users_first_install_and_year_over_year(spark):
    acts = spark.createDataFrame(
        [(1, 10, ts("2020-05-01 00:00:00"), "Install"), (1, 10, ts("2022-05-01 00:00:00"), "Install"),
         (2, 11, ts("2022-02-01 00:00:00"), "Install"), (3, 12, ts("2022-02-01 00:00:00"), "Remove")],
        ACTIONS,
    )
    assert rows(c.top_apps_by_new_users(acts)) == [(11,)]
    assert rows(c.top_apps_by_new_users_yoy(acts)) == [(10,), (11,)]
    only_old = spark.createDataFrame([(1, 10, ts("2020-05-01 00:00:00"), "Install"), (1, 10, ts("2022-05-01 00:00:00"), "Install")], ACTIONS)
    assert c.top_apps_by_new_users(only_old).count() == 0
    assert rows(c.top_apps_by_new_users_yoy(only_old)) == [(10,)]


def test_always_growing_needs_every_month(spark):
    apps = spark.createDataFrame([(10, "a"), (11, "b")], "app_id long, app_name string")
    data = [(1, 10, ts(f"2021-{m:02d}-03 00:00:00"), "Install") for m in range(1, 13)]
    data += [(1, 11, ts(f"2021-{m:02d}-03 00:00:00"), "Install") for m in range(1, 12)]
    assert rows(c.always_growing_apps(apps, spark.createDataFrame(data, ACTIONS))) == [(10, "a")]


PURCHASES = "ts timestamp, username string, item_id long"


def test_busiest_year_tie_goes_to_earliest(spark):
    data = [(ts("2019-06-01 00:00:00"), "u", 1)] * 200 + [(ts("2020-06-01 00:00:00"), "u", 1)] * 200
    assert rows(c.busiest_year(spark.createDataFrame(data, PURCHASES))) == [(2019, 200)]
    assert c.busiest_year(spark.createDataFrame([], PURCHASES)).count() == 0


def test_weak_months_with_and_without_sales(spark):
    items = spark.createDataFrame([(1, "old", d("2015-01-01")), (2, "new", d("2020-02-01")), (3, "idle", d("2010-01-01"))],
                                  "item_id long, category string, first_listed date")
    # Item 1: ten months with ten distinct customers each, two months without sales.
    data = [(ts(f"2020-{m:02d}-05 00:00:00"), f"u{k}", 1) for m in range(1, 11) for k in range(10)]
    purchases = spark.createDataFrame(data, PURCHASES)
    assert rows(c.weak_items(items, purchases)) == [(1, "old"), (3, "idle")]
    assert rows(c.weak_items_observed(items, purchases)) == [(3, "idle")]


def test_sales_and_books(spark):
    sales = spark.createDataFrame(
        [(1, d("2020-01-01"), 100.0, True), (1, d("2020-02-01"), 5200.0, True), (1, d("2020-02-01"), 9e9, False),
         (2, d("2020-01-01"), 100.0, True), (2, d("2020-02-01"), 5100.0, True)],
        "model_id long, date date, price double, eu boolean",
    )
    assert rows(c.wide_price_spread_models(sales)) == [(1,)]
    assert rows(c.global_bestsellers(sales, min_sales=1)) == [(1,)]
    models = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "B")], "model_id long, manufacturer string")
    assert rows(c.slow_selling_manufacturers(models, sales, max_sales=3, min_models=3)) == [("A", 3)]
    assert c.slow_selling_manufacturers(models, sales, max_sales=2, min_models=3).count() == 0
    books = spark.createDataFrame([(1, 7, d("2018-01-01")), (1, 7, d("2018-01-01")), (1, 7, d("2018-02-01")), (2, 7, d("2017-01-01")), (2, 7, d("2017-01-01"))],
                                  "customer_id long, bid long, date date")
    assert rows(c.repeat_purchases(books)) == [(1, 7)]
    assert rows(c.peak_daily_sales(books)) == [(7, 2)]


WATCHED = "username string, mid string, start_ts timestamp, end_ts timestamp"


def test_viewing_log(spark):
    data = [("u1", "m1", ts("2019-03-01 00:00:00"), None), ("u1", "m1", ts("2019-04-01 00:00:00"), None),
            ("u1", "m2", ts("2019-03-01 00:00:00"), None), ("u2", "m2", ts("2019-03-01 00:00:00"), None),
            ("u3", "m3", ts("2016-03-01 00:00:00"), None), ("u4", "m3", ts("2016-04-01 00:00:00"), None),
            ("u5", "m4", ts("2016-03-01 00:00:00"), None), ("u5", "m4", ts("2017-03-01 00:00:00"), None)]
    watched = spark.createDataFrame(data, WATCHED)
    assert rows(c.single_viewer_movies(watched)) == [("m1",)]
    assert rows(c.one_year_hits(watched, min_views=2)) == [("m1", 2019), ("m2", 2019), ("m3", 2016)]
    # 2016: m3 has 2 viewers; 2017: m4 alone; 2019: m2 has 2 viewers.
    assert c.repeat_top_movies(watched).count() == 0
    tie = spark.createDataFrame([("u1", "b", ts("2016-01-01 00:00:00"), None), ("u2", "a", ts("2016-01-01 00:00:00"), None),
                                 ("u1", "a", ts("2017-01-01 00:00:00"), None)], WATCHED)
    assert rows(c.repeat_top_movies(tie)) == [("a",)]


def test_approx_viewers_within_error(spark, sf001):
    approx = {(r.mid, r.year): r.viewers for r in c.approx_distinct_viewers_job(spark, sf001).collect()}
    exact = {(r.mid, r.year): r.viewers for r in c.yearly_viewers(spark.read.parquet(sf001 + "/watched.parquet")).collect()}
    assert approx.keys() == exact.keys()
    errors = sorted(abs(approx[k] - exact[k]) / exact[k] for k in exact)
    assert errors[int(len(errors) * 0.95) - 1] <= 0.05 and errors[-1] <= 0.15


def test_viewing_queries_match_sql(spark, sf001):
    for job, sql in [
        (c.single_viewer_movies_job, c.SINGLE_VIEWER_MOVIES_SQL),
        (c.one_year_hits_job, c.ONE_YEAR_HITS_SQL),
        (c.repeat_top_movies_job, c.REPEAT_TOP_MOVIES_SQL),
    ]:
        assert spark_rows(job(spark, sf001)) == duck_rows(sf001, sql)
