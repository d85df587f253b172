"""Ready-made analytics, grouped by domain.

Each analytic is ``f(DataFrame..., **params) -> DataFrame``; parameters
default to each analysis's standard thresholds and periods.  Functions named
``*_job(spark, base, ...)`` read the tables of a data folder and run one
analytic over them.
"""
