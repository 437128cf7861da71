"""Retail, product and payment analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   - typed readers and parsers for the raw tables, text drops, logs and API pages.
* ``functions`` - Column-level building blocks (net amounts, calendars, ordered running sums).
* ``operators`` - reusable DataFrame operators (ABC/XYZ, baskets, active users, retention,
  chains, overdue loans, ledgers, forecasts, KPIs, profiling).
* ``plans``     - the named jobs: each takes ``(spark, data_dir)`` and returns a lazy DataFrame.
* ``streaming`` - incremental loads built on Structured Streaming with checkpoints.
"""

__version__ = "0.1.0"
