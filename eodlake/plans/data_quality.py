"""Data quality reports on the raw price tables.

All of them are single grouped aggregations with map-side combining, or
broadcast lookups against the (bounded) holiday list, so none of them
shuffles the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.functions.columns import nan_to_null
from eodlake.operators.calendar import FULL_CLOSURE
from eodlake.plans.database_path import WINDOW_END, WINDOW_START
from eodlake.operators.periods import quoted_universe
from eodlake.sources.tables import MarketTables

SYMBOL_MAX_CHARS = 16


def _both_tables(t: MarketTables) -> DataFrame:
    q = t.quotes().select(
        F.lit("eod_quotes").alias("table_name"), F.col("ticker").alias("symbol"), "date", "adj_close"
    )
    i = t.indices().select(F.lit("eod_indices").alias("table_name"), "symbol", "date", "adj_close")
    return q.unionByName(i)


def price_key_violations(spark: SparkSession, base: str, max_chars: int = SYMBOL_MAX_CHARS) -> DataFrame:
    """Rows breaking the ``(symbol, date)`` key, its non-null rule or the length limit.

    One aggregate per ``(table, symbol, date)``; each failing rule becomes a
    row.  Length is in Unicode code points.
    """
    keyed = _both_tables(MarketTables(spark, base)).groupBy("table_name", "symbol", "date").agg(
        F.count("*").alias("n_rows")
    )
    rules = F.array(
        F.when(F.col("n_rows") > 1, F.lit("duplicate_key")),
        F.when(F.col("symbol").isNull() | F.col("date").isNull(), F.lit("null_key")),
        F.when(F.char_length("symbol") > max_chars, F.lit("too_long")),
    )
    return keyed.select(
        "table_name", "symbol", "date", F.explode(F.filter(rules, lambda x: x.isNotNull())).alias("rule"), "n_rows"
    )


def off_calendar_quotes(spark: SparkSession, base: str) -> DataFrame:
    """Price rows dated on weekends or full market closures."""
    t = MarketTables(spark, base)
    closed = (
        t.holidays()
        .where(F.col("closure") == FULL_CLOSURE)
        .select(F.col("holiday_date").alias("date"))
        .distinct()
        .withColumn("_closed", F.lit(True))
    )
    rows = _both_tables(t).join(F.broadcast(closed), "date", "left")
    weekend = F.dayofweek("date").isin(1, 7)
    kind = F.when(weekend, "weekend").when(F.col("_closed"), "holiday")
    return rows.where(kind.isNotNull()).select(
        "table_name", "symbol", "date", nan_to_null("adj_close").alias("adj_close"), kind.alias("day_kind")
    )


def date_range_check(spark: SparkSession, base: str, lo=WINDOW_START, hi=WINDOW_END) -> DataFrame:
    """First and last date and row count per table, overall and within the window.

    One pass per table computes both scopes with conditional aggregates.
    """
    t = MarketTables(spark, base)
    out = None
    for name, df in (("eod_quotes", t.quotes()), ("eod_indices", t.indices())):
        inside = F.col("date").between(lo, hi)
        agg = df.agg(
            F.min("date").alias("a_min"),
            F.max("date").alias("a_max"),
            F.count("*").alias("a_n"),
            F.min(F.when(inside, F.col("date"))).alias("w_min"),
            F.max(F.when(inside, F.col("date"))).alias("w_max"),
            F.count_if(inside).alias("w_n"),
        )
        two = agg.select(
            F.explode(
                F.array(
                    F.struct(F.lit("all").alias("scope"), F.col("a_min").alias("min_date"),
                             F.col("a_max").alias("max_date"), F.col("a_n").alias("n_rows")),
                    F.struct(F.lit("window").alias("scope"), F.col("w_min").alias("min_date"),
                             F.col("w_max").alias("max_date"), F.col("w_n").alias("n_rows")),
                )
            ).alias("s")
        ).select(F.lit(name).alias("table_name"), "s.*")
        out = two if out is None else out.unionByName(two)
    return out


def yearly_coverage(spark: SparkSession, base: str, days_per_year: int = 252) -> DataFrame:
    """Rows per calendar year and a rough count of full-year tickers."""
    q = MarketTables(spark, base).quotes()
    return q.groupBy(F.year("date").alias("year")).agg(F.count("*").alias("n_rows")).select(
        "year", "n_rows", (F.col("n_rows") / F.lit(days_per_year)).cast("bigint").alias("full_years")
    )


def symbol_coverage(spark: SparkSession, base: str, lo=WINDOW_START, hi=WINDOW_END) -> DataFrame:
    """First and last quote date and row count per ticker within the window."""
    q = MarketTables(spark, base).quotes().where(F.col("date").between(lo, hi))
    return q.groupBy("ticker").agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date"), F.count("*").alias("price_count")
    )


def universe_by_period(spark: SparkSession, base: str) -> DataFrame:
    """How many tickers and dates have quotes in every run of months, to choose an analysis window."""
    return quoted_universe(MarketTables(spark, base).quotes())


# -- the same results restated in DuckDB SQL, for tests -------------------

_BOTH = """both_t AS (
  SELECT 'eod_quotes' AS table_name, ticker AS symbol, date, adj_close FROM eod_quotes
  UNION ALL
  SELECT 'eod_indices', symbol, date, adj_close FROM eod_indices
)"""

PRICE_KEY_VIOLATIONS_SQL = (
    "WITH " + _BOTH + """,
k AS (SELECT table_name, symbol, date, count(*) AS n_rows FROM both_t GROUP BY table_name, symbol, date)
SELECT table_name, symbol, date, 'duplicate_key' AS rule, n_rows FROM k WHERE n_rows > 1
UNION ALL
SELECT table_name, symbol, date, 'null_key', n_rows FROM k WHERE symbol IS NULL OR date IS NULL
UNION ALL
SELECT table_name, symbol, date, 'too_long', n_rows FROM k WHERE length(symbol) > 16"""
)

OFF_CALENDAR_QUOTES_SQL = (
    "WITH " + _BOTH + """
SELECT table_name, symbol, date, CASE WHEN isnan(adj_close) THEN NULL ELSE CAST(adj_close AS DOUBLE) END AS adj_close,
  CASE WHEN isodow(date) >= 6 THEN 'weekend' ELSE 'holiday' END AS day_kind
FROM both_t
WHERE isodow(date) >= 6 OR date IN (SELECT holiday_date FROM market_holidays WHERE closure = 'full')"""
)

DATE_RANGE_CHECK_SQL = """
SELECT 'eod_quotes' AS table_name, 'all' AS scope, min(date) AS min_date, max(date) AS max_date, count(*) AS n_rows FROM eod_quotes
UNION ALL SELECT 'eod_quotes', 'window', min(date), max(date), count(*) FROM eod_quotes WHERE date BETWEEN DATE '2015-01-01' AND DATE '2020-12-31'
UNION ALL SELECT 'eod_indices', 'all', min(date), max(date), count(*) FROM eod_indices
UNION ALL SELECT 'eod_indices', 'window', min(date), max(date), count(*) FROM eod_indices WHERE date BETWEEN DATE '2015-01-01' AND DATE '2020-12-31'
"""

YEARLY_COVERAGE_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows, count(*) // 252 AS full_years
FROM eod_quotes GROUP BY 1"""

SYMBOL_COVERAGE_SQL = """
SELECT ticker, min(date) AS min_date, max(date) AS max_date, count(*) AS price_count
FROM eod_quotes WHERE date BETWEEN DATE '2015-01-01' AND DATE '2020-12-31' GROUP BY ticker"""
