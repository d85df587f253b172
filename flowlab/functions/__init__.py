"""Column expressions shared by the analytics.  All are built-in Spark functions."""
