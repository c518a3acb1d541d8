"""eodlake: end-of-day market data analytics on Spark.

Daily stock and index prices are kept as long tables ``(symbol, date, value)``.
The library aligns them to a trading calendar, screens incomplete or implausible
series, fills short gaps, computes returns, reports risk and benchmark-relative
statistics, and fits and backtests many minimum-variance portfolios at once.

Subpackages:

* ``functions``  column expressions shared by the operators
* ``sources``    table readers, versioned snapshots, CSV export, vendor line parsing
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``plans``      end-to-end jobs that read a table folder and return a result
* ``streaming``  Structured Streaming ingestion of quotes and returns
"""

__version__ = "0.1.0"
