"""Sales, prices, purchases, app actions and viewing logs.

Inputs are generic: stock_prices (stock_id, ts, price); book_purchases
(customer_id, bid, date); watched (username, mid, start_ts, ...); bike_sales
(model_id, date, price, eu) with bike_models (model_id, manufacturer); apps
(app_id, app_name, price, category, company) with actions (user_id, app_id,
ts, action); items (item_id, category, first_listed) with item_purchases (ts,
username, item_id).  Years and months are UTC calendar periods.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.functions.time import bound, between_days, in_years, year_start
from flowlab.operators.aggregates import best_per_group, count_when, rows_at_max, single_value_groups, top_k
from flowlab.operators.dimensions import attach_activity
from flowlab.operators.timelines import running
from flowlab.session import use_utc
from flowlab.sources.tables import read_table

# --- stock prices ------------------------------------------------------------------


def peak_price(prices: DataFrame, stock="GOOG", year: int = 2017) -> DataFrame:
    """The stock's highest price in the year and the earliest time it was reached."""
    rows = prices.filter(
        (F.col("stock_id") == F.lit(stock)) & in_years(prices, "ts", year) & F.col("price").isNotNull()
    )
    return top_k(rows, 1, [F.desc("price"), F.asc("ts")]).select("price", "ts")


def daily_ranges(prices: DataFrame, year: int) -> DataFrame:
    """Per stock and date of the year: max price minus min price (null prices ignored)."""
    rows = prices.filter(in_years(prices, "ts", year) & F.col("price").isNotNull())
    return rows.groupBy("stock_id", F.to_date("ts").alias("date")).agg(
        (F.max("price") - F.min("price")).alias("_range")
    )


def volatile_day_counts(prices: DataFrame, year: int = 2017, spread: float = 10) -> DataFrame:
    """Per stock, the number of dates of the year whose price range exceeds ``spread``."""
    return (
        daily_ranges(prices, year)
        .filter(F.col("_range") > F.lit(spread))
        .groupBy("stock_id")
        .agg(F.count("*").alias("n_days"))
    )


def stable_variation_days(prices: DataFrame, year: int = 2017, diff: float = 0.1) -> DataFrame:
    """Stock days d whose range differs by at most ``diff`` from the range of day d + 1.

    The next day is found with an equi-join on (stock, date + 1), so a gap day breaks the pair.
    """
    today = daily_ranges(prices, year)
    tomorrow = today.select("stock_id", F.date_sub("date", 1).alias("date"), F.col("_range").alias("_next"))
    return (
        today.join(tomorrow, ["stock_id", "date"])
        .filter(F.abs(F.col("_next") - F.col("_range")) <= F.lit(diff))
        .select("stock_id", "date")
    )


# --- book purchases ---------------------------------------------------------------


def repeat_purchases(purchases: DataFrame, year: int = 2018, min_times: int = 2) -> DataFrame:
    """(customer, book) pairs bought at least ``min_times`` in the year."""
    return (
        purchases.filter(in_years(purchases, "date", year))
        .groupBy("customer_id", "bid")
        .count()
        .filter(F.col("count") >= min_times)
        .select("customer_id", "bid")
    )


def peak_daily_sales(purchases: DataFrame, year: int = 2018) -> DataFrame:
    """Per book, its highest number of purchases on one day of the year."""
    return (
        purchases.filter(in_years(purchases, "date", year))
        .groupBy("bid", "date")
        .agg(F.count("*").alias("_d"))
        .groupBy("bid")
        .agg(F.max("_d").alias("max_daily"))
    )


# --- viewing log ------------------------------------------------------------------


def single_viewer_movies(watched: DataFrame, year: int = 2019) -> DataFrame:
    """Movies whose viewings that started in the year were all by one user."""
    rows = watched.filter(in_years(watched, "start_ts", year))
    return single_value_groups(rows, "mid", "username").select("mid")


def one_year_hits(watched: DataFrame, first="2015-09-17", last="2020-09-16", min_views: int = 1000) -> DataFrame:
    """Movies watched at least ``min_views`` times in the date range, all within one calendar year."""
    rows = watched.filter(between_days(watched, "start_ts", first, last))
    year = F.year("start_ts")
    return (
        rows.groupBy("mid")
        .agg(F.count("*").alias("_n"), F.min(year).alias("_lo"), F.max(year).alias("_hi"))
        .filter((F.col("_n") >= min_views) & (F.col("_lo") == F.col("_hi")))
        .select("mid", F.col("_lo").alias("year"))
    )


def yearly_viewers(watched: DataFrame) -> DataFrame:
    """Exact number of distinct viewers per (movie, year)."""
    return watched.groupBy("mid", F.year("start_ts").alias("year")).agg(F.count_distinct("username").alias("viewers"))


def repeat_top_movies(watched: DataFrame, min_years: int = 2) -> DataFrame:
    """Movies that had the most distinct viewers of the year in at least ``min_years`` years.

    A tie goes to the smallest id; the year's winner is a grouped minimum, not a window.
    """
    per_year = yearly_viewers(watched)
    winners = best_per_group(per_year, ["year"], [-F.col("viewers"), F.col("mid")], ["mid"])
    return winners.groupBy("mid").count().filter(F.col("count") >= min_years).select("mid")


def yearly_movie_chart(watched: DataFrame, places: int = 10) -> DataFrame:
    """(year, rank, mid, viewers): each year's movies with the most distinct viewers, all ties kept.

    A movie's rank is 1 plus the number of movies with more viewers in that year.  Spark keeps the
    first ``places`` ranks of each task before the shuffle, so a year's movies never meet in full.
    """
    order = Window.partitionBy("year").orderBy(F.desc("viewers"))
    ranked = yearly_viewers(watched).withColumn("rank", F.rank().over(order))
    return ranked.filter(F.col("rank") <= places).select("year", "rank", "mid", "viewers")


def approx_distinct_viewers(watched: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Distinct viewers per (movie, year), estimated with HyperLogLog++ (relative standard deviation ``rsd``).

    Each group keeps a fixed-size sketch instead of its set of users, so very
    large groups cost the same memory as small ones, and partial sketches are
    merged after the shuffle.
    """
    return watched.groupBy("mid", F.year("start_ts").alias("year")).agg(
        F.approx_count_distinct("username", rsd).alias("viewers")
    )


def peak_concurrent_viewers(watched: DataFrame) -> DataFrame:
    """(mid, viewers, peak_ts): the most people who watched a movie at once, and when that was first reached.

    A viewing runs up to, not including, its end; one without an end after its start is ignored.  A user's overlapping
    viewings of a movie count once: only the begin and end of each unbroken stretch change the number of viewers.
    """
    viewings = watched.filter(F.col("end_ts") > F.col("start_ts"))
    own = Window.partitionBy("mid", "username").orderBy("start_ts", "end_ts")
    until = F.max("end_ts").over(own.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("end_ts").over(own.rowsBetween(Window.unboundedPreceding, -1))
    then = F.lead("start_ts").over(own)
    begins = F.when(before.isNull() | (F.col("start_ts") > before), F.struct(F.col("start_ts").alias("at"), F.lit(1).alias("change")))
    ends = F.when(then.isNull() | (then > until), F.struct(until.alias("at"), F.lit(-1).alias("change")))
    changes = viewings.select("mid", F.array_compact(F.array(begins, ends)).alias("changes")).select("mid", F.inline("changes"))
    changes = changes.groupBy("mid", "at").agg(F.sum("change").alias("change"))
    levels = running(changes, "mid", "at", F.to_date("at"), "change", "viewers")
    peaks = best_per_group(levels, ["mid"], [-F.col("viewers"), F.col("at")], ["viewers", "at"])
    return peaks.withColumnRenamed("at", "peak_ts")


# --- bike sales -------------------------------------------------------------------


def global_bestsellers(sales: DataFrame, year: int = 2020, min_sales: int = 10_000) -> DataFrame:
    """Models with at least ``min_sales`` sales inside the EU and as many outside, in the year."""
    return (
        sales.filter(in_years(sales, "date", year))
        .groupBy("model_id")
        .agg(count_when(F.col("eu")).alias("_in"), count_when(~F.col("eu")).alias("_out"))
        .filter(F.least("_in", "_out") >= min_sales)
        .select("model_id")
    )


def wide_price_spread_models(sales: DataFrame, year: int = 2020, spread: float = 5000) -> DataFrame:
    """Models whose EU sale prices in the year spread by more than ``spread``."""
    return (
        sales.filter(in_years(sales, "date", year) & F.coalesce(F.col("eu"), F.lit(False)))
        .groupBy("model_id")
        .agg((F.max("price") - F.min("price")).alias("_spread"))
        .filter(F.col("_spread") > F.lit(spread))
        .select("model_id")
    )


def slow_selling_manufacturers(
    models: DataFrame, sales: DataFrame, max_sales: int = 10, min_models: int = 15
) -> DataFrame:
    """Manufacturers with at least ``min_models`` models sold at most ``max_sales`` times (never-sold included)."""
    per_model = sales.groupBy("model_id").agg(F.count("*").alias("_n"))
    slow = attach_activity(models.select("model_id", "manufacturer"), per_model, "model_id", {"_n": 0}).filter(
        F.col("_n") <= max_sales
    )
    return (
        slow.groupBy("manufacturer")
        .agg(F.count("*").alias("n_models"))
        .filter(F.col("n_models") >= min_models)
    )


# --- apps -------------------------------------------------------------------------


def mostly_free_game_companies(apps: DataFrame, category="Game") -> DataFrame:
    """Companies with more free than paid apps of the category, with their number of such apps."""
    return (
        apps.filter(F.col("category") == F.lit(category))
        .groupBy("company")
        .agg(count_when(F.col("price") == 0).alias("_free"), F.count("*").alias("n_games"))
        .filter(F.col("_free") * 2 > F.col("n_games"))
        .select("company", "n_games")
    )


def always_growing_apps(apps: DataFrame, actions: DataFrame, year: int = 2021) -> DataFrame:
    """Apps with more installs than removals in every month of the year (a month without actions fails)."""
    monthly = (
        actions.filter(in_years(actions, "ts", year) & F.col("action").isin("Install", "Remove"))
        .groupBy("app_id", F.month("ts").alias("_month"))
        .agg(count_when(F.col("action") == "Install").alias("_i"), count_when(F.col("action") == "Remove").alias("_r"))
    )
    growing = monthly.groupBy("app_id").agg(count_when(F.col("_i") > F.col("_r")).alias("_good")).filter(
        F.col("_good") == 12
    )
    return apps.select("app_id", "app_name").join(growing, "app_id", "left_semi")


def top_apps_by_new_users(actions: DataFrame, cutoff="2022-01-01") -> DataFrame:
    """Apps with the most users whose first install is on or after ``cutoff``; all ties kept."""
    known = actions.dropna(subset=["app_id", "user_id"])
    first = known.filter(F.col("action") == "Install").groupBy("app_id", "user_id").agg(F.min("ts").alias("_first"))
    new_users = first.filter(F.col("_first") >= bound(actions, "ts", dt.date.fromisoformat(str(cutoff))))
    return rows_at_max(new_users.groupBy("app_id").agg(F.count("*").alias("_u")), "_u").select("app_id")


def top_apps_by_new_users_yoy(actions: DataFrame, year: int = 2022) -> DataFrame:
    """Apps with the most users who installed in ``year`` but not in ``year - 1``; all ties kept."""
    installs = actions.dropna(subset=["app_id", "user_id"]).filter(F.col("action") == "Install")
    this_year = installs.filter(in_years(actions, "ts", year)).select("app_id", "user_id").distinct()
    last_year = installs.filter(in_years(actions, "ts", year - 1)).select("app_id", "user_id").distinct()
    new_pairs = this_year.join(last_year, ["app_id", "user_id"], "left_anti")
    return rows_at_max(new_pairs.groupBy("app_id").agg(F.count("*").alias("_u")), "_u").select("app_id")


# --- item purchases ------------------------------------------------------------------


def busiest_year(purchases: DataFrame) -> DataFrame:
    """The year with the most purchases; the earliest year wins a tie."""
    per_year = purchases.groupBy(F.year("ts").alias("year")).agg(F.count("*").alias("n"))
    return top_k(per_year, 1, [F.desc("n"), F.asc("year")])


def consistent_bestsellers(
    purchases: DataFrame, first: int = 2020, second: int = 2021, min_purchases: int = 10_000
) -> DataFrame:
    """Items bought at least ``min_purchases`` times in each of two years."""
    year = F.year("ts")
    return (
        purchases.filter(in_years(purchases, "ts", first) | in_years(purchases, "ts", second))
        .groupBy("item_id")
        .agg(count_when(year == first).alias("_a"), count_when(year == second).alias("_b"))
        .filter(F.least("_a", "_b") >= min_purchases)
        .select("item_id")
    )


def _monthly_customers(purchases: DataFrame, year: int) -> DataFrame:
    return (
        purchases.filter(in_years(purchases, "ts", year))
        .groupBy("item_id", F.month("ts").alias("_month"))
        .agg(F.count_distinct("username").alias("_c"))
    )


def _older_items(items: DataFrame, year: int) -> DataFrame:
    listed_before = F.col("first_listed") < bound(items, "first_listed", year_start(year))
    return items.filter(listed_before).select("item_id", "category")


def weak_items(
    items: DataFrame, purchases: DataFrame, year: int = 2020, min_customers: int = 10, min_weak: int = 2
) -> DataFrame:
    """Items listed before the year with at least ``min_weak`` weak months; months without sales are weak."""
    good = (
        _monthly_customers(purchases, year)
        .filter(F.col("_c") >= min_customers)
        .groupBy("item_id")
        .agg(F.count("*").alias("_good"))
    )
    return (
        attach_activity(_older_items(items, year), good, "item_id", {"_good": 0})
        .filter(F.lit(12) - F.col("_good") >= min_weak)
        .select("item_id", "category")
    )


def weak_items_observed(
    items: DataFrame, purchases: DataFrame, year: int = 2020, min_customers: int = 10, min_weak: int = 2
) -> DataFrame:
    """Items listed before the year, except those with sales and fewer than ``min_weak`` weak months.

    Only months with sales can be weak, so items without sales in the year are returned.
    """
    steady = (
        _monthly_customers(purchases, year)
        .groupBy("item_id")
        .agg(count_when(F.col("_c") < min_customers).alias("_weak"))
        .filter(F.col("_weak") < min_weak)
    )
    return _older_items(items, year).join(steady, "item_id", "left_anti")


# --- jobs over a data folder ---------------------------------------------------------


def _watched(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "watched")


def single_viewer_movies_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return single_viewer_movies(_watched(spark, base), **params)


def one_year_hits_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return one_year_hits(_watched(spark, base), **params)


def repeat_top_movies_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return repeat_top_movies(_watched(spark, base), **params)


def yearly_movie_chart_job(spark: SparkSession, base: str, places: int = 10) -> DataFrame:
    return yearly_movie_chart(_watched(spark, base), places)


def peak_concurrent_viewers_job(spark: SparkSession, base: str) -> DataFrame:
    return peak_concurrent_viewers(_watched(spark, base))


def approx_distinct_viewers_job(spark: SparkSession, base: str, **params) -> DataFrame:
    return approx_distinct_viewers(_watched(spark, base), **params)


# --- SQL statements of the same results (DuckDB dialect), used to check the plans ---------

SINGLE_VIEWER_MOVIES_SQL = """
SELECT mid FROM watched WHERE year(timezone('UTC', start_ts)) = 2019
GROUP BY mid HAVING count(DISTINCT username) = 1
"""

ONE_YEAR_HITS_SQL = """
SELECT mid, CAST(min(year(timezone('UTC', start_ts))) AS INTEGER) AS year FROM watched
WHERE CAST(timezone('UTC', start_ts) AS DATE) BETWEEN DATE '2015-09-17' AND DATE '2020-09-16'
GROUP BY mid
HAVING count(*) >= 1000 AND min(year(timezone('UTC', start_ts))) = max(year(timezone('UTC', start_ts)))
"""

REPEAT_TOP_MOVIES_SQL = """
WITH v AS (SELECT year(timezone('UTC', start_ts)) AS y, mid, count(DISTINCT username) AS v FROM watched GROUP BY 1, 2),
t AS (SELECT y, mid, row_number() OVER (PARTITION BY y ORDER BY v DESC, mid ASC) AS rn FROM v)
SELECT mid FROM t WHERE rn = 1 GROUP BY mid HAVING count(*) >= 2
"""

YEARLY_MOVIE_CHART_SQL = """
WITH v AS (SELECT CAST(year(timezone('UTC', start_ts)) AS INTEGER) AS year, mid, count(DISTINCT username) AS viewers
           FROM watched GROUP BY 1, 2),
r AS (SELECT year, CAST(rank() OVER (PARTITION BY year ORDER BY viewers DESC) AS INTEGER) AS rank, mid, viewers FROM v)
SELECT * FROM r WHERE rank <= 10
"""

PEAK_CONCURRENT_VIEWERS_SQL = """
WITH v AS (SELECT DISTINCT mid, username, start_ts, end_ts FROM watched WHERE end_ts > start_ts),
n AS (
  SELECT a.mid, a.start_ts AS peak_ts, count(DISTINCT b.username) AS viewers
  FROM (SELECT DISTINCT mid, start_ts FROM v) a JOIN v b ON a.mid = b.mid AND b.start_ts <= a.start_ts AND b.end_ts > a.start_ts
  GROUP BY ALL)
SELECT mid, viewers, timezone('UTC', peak_ts) AS peak_ts FROM n QUALIFY row_number() OVER (PARTITION BY mid ORDER BY viewers DESC, n.peak_ts) = 1
"""
