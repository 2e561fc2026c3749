"""smogwatch: air-quality readings analytics on Apache Spark.

The package turns landed AQI API responses into a readings table, backfills
missing hourly slots, validates and de-duplicates the readings, maintains the
per-city daily rollup, raises threshold alerts and answers the dashboard's
reporting queries.  Every operator is a function from DataFrames to a
DataFrame; I/O stays in ``smogwatch.sources`` and whole jobs live in
``smogwatch.plans``.
"""

__all__ = ["schemas"]
