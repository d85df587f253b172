"""flowlab: analytics over logs, transactions, reviews and streams, built on Spark DataFrames.

Every analytic is a lazy function from DataFrames to a DataFrame.  Nothing is
collected to the driver; callers decide when to run a plan (``show``,
``write``, ``count``) and where results go.

Sub-packages:

* ``sources``   – readers and writers for the supported file layouts;
* ``functions`` – column expressions shared by the analytics (tokens, slots, periods);
* ``operators`` – reusable DataFrame patterns (conditional counts, best row per
  group, co-occurring pairs, activity per dimension row, ...);
* ``plans``     – the ready-made analytics, grouped by domain, plus ML pipelines;
* ``streaming`` – Structured Streaming jobs (hashtag windows, live slot table).
"""

__version__ = "0.1.0"
