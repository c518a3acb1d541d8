"""Quotes and returns kept up to date month by month as vendor files land.

A load finds the months its lines touch and rewrites only those.  Returns are kept for all
symbols, with a tally per symbol and month of quote rows and of returns above 100 %.  The
exclusions follow from the tallies alone, so months that no line touches are only read for
symbols that were excluded or admitted by the change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.operators import calendar as calendar_ops
from eodlake.operators import prices as ops
from eodlake.operators.monthly_quotes import MonthlyQuotes, months_of
from eodlake.plans.database_path import WINDOW_START
from eodlake.plans.quote_loading import CLASSIFIED_LINES_CTE, LOAD_QUOTE_FILES_SQL
from eodlake.plans.sql_fragments import database_path_cte
from eodlake.sources import snapshots
from eodlake.sources.monthly import month_parts, read_months, write_months
from eodlake.sources.tables import MarketTables

ALL_RETURNS = "all_returns"
TALLIES = "tallies"
DAILY_RETURNS = "daily_returns"


def load_quotes_by_month(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load the landed vendor files into the quote table stored by month, and report each month.

    One row per month that has rows before or after: its rows before, those replaced, the loaded
    ones and the rows after.  Files loaded again change nothing.
    """
    t = MarketTables(spark, base)
    stored = MonthlyQuotes(t.quotes(), root or snapshots.run_folder(spark, "quotes_by_month"))
    before = stored.quotes()
    winners = stored.load(t.quote_lines())
    month = F.trunc("date", "month").alias("month")
    replaced = before.join(winners.select("ticker", "date"), ["ticker", "date"], "left_semi")
    counted = [(before, "n_before"), (replaced, "n_replaced"), (winners, "n_loaded"), (stored.quotes(), "n_after")]
    rows = None
    for part, name in counted:
        found = part.groupBy(month).agg(F.count("*").alias("n")).select("month", F.lit(name).alias("what"), "n")
        rows = found if rows is None else rows.unionByName(found)
    counts = rows.groupBy("month").agg(*[F.coalesce(F.sum(F.when(F.col("what") == name, F.col("n"))), F.lit(0)).alias(name) for _, name in counted])
    return counts.withColumn("touched", F.col("n_loaded") > 0)


class MonthlyReturns:
    """Daily returns of the window ``[lo, hi]``, kept equal to a rebuild from the stored quotes."""

    RETURNS = "symbol string, date date, ret double"
    COUNTS = "symbol string, month_start date, n_rows bigint, n_high bigint"

    def __init__(self, quotes: MonthlyQuotes, tables: MarketTables, lo: str, hi: str):
        self.indices = tables.indices()
        self.quotes, self.spark, self.root = quotes, quotes.spark, quotes.root
        self.lo, self.hi = lo, hi
        self.cal = snapshots.write_snapshot(calendar_ops.trading_calendar(tables.holidays(), *calendar_ops.covering(lo, hi)), self.root, "calendar")
        self.n_days = calendar_ops.window_bounds(self.cal, lo, hi).n_days

    def _read(self, name: str, schema: str, months: list[dt.date] | None = None) -> DataFrame:
        return read_months(self.spark, self.root, name, self.spark.createDataFrame([], schema).schema, months)

    def refresh(self, months: list[dt.date] | None = None) -> None:
        """Compute the returns and tallies of ``months`` (of the whole window without them) from the stored quotes."""
        quotes = self.quotes.quotes(months)
        counted = quotes.where(F.col("date").between(self.lo, self.hi))
        if months is not None:
            # The first returns of a month need the last prices before it.
            first = self.cal.where(F.trunc("date", "month").isin(months)).select(F.col("prev_trading_day").alias("date")).distinct()
            before = [r.date for r in first.where(~F.trunc("date", "month").isin(months)).collect()]
            earlier = self.quotes.quotes(sorted({d.replace(day=1) for d in before})).where(F.col("date").isin(before))
            quotes = quotes.unionByName(earlier)
        prices = ops.price_window(quotes, self.indices, self.lo, self.hi)
        returns = ops.daily_returns(ops.previous_price_pairs(prices, self.cal))
        if months is not None:
            returns = returns.where(F.trunc("date", "month").isin(months))
        write_months(returns, months, self.root, ALL_RETURNS)
        start = F.trunc("date", "month").alias("month_start")
        n_rows = counted.groupBy(F.col("ticker").alias("symbol"), start).agg(F.count("*").alias("n_rows"))
        high = self.all_returns(months).where(F.col("ret") > 1.0).groupBy("symbol", start).agg(F.count("*").alias("n_high"))
        tallies = n_rows.join(high, ["symbol", "month_start"], "full").fillna(0, ["n_rows", "n_high"])
        write_months(tallies, months, self.root, TALLIES, by="month_start")

    def all_returns(self, months: list[dt.date] | None = None) -> DataFrame:
        """Returns of every symbol, excluded ones included."""
        return self._read(ALL_RETURNS, self.RETURNS, months)

    def excluded(self) -> DataFrame:
        """Quoted tickers below 99 % completeness and symbols with a return above 100 %, stored."""
        total = self._read(TALLIES, self.COUNTS).groupBy("symbol").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_high").alias("n_high"))
        # Index symbols have no quote rows and are not judged by them.
        incomplete = (F.col("n_rows") > 0) & ~F.coalesce(F.try_divide("n_rows", F.lit(float(self.n_days))) >= 0.99, F.lit(False))
        return snapshots.write_snapshot(total.where(incomplete | (F.col("n_high") > 0)).select("symbol"), self.root, "excluded")

    def build(self) -> None:
        """Compute and publish everything."""
        self.refresh()
        write_months(ops.without_symbols(self.all_returns(), self.excluded()), None, self.root, DAILY_RETURNS)

    def update(self, changed: DataFrame) -> DataFrame:
        """Bring the published returns up to date after quotes of the dates in ``changed`` did change; returns the differences.

        Only months with a different return are published anew.
        """
        days = changed.select("date").where(F.col("date").between(self.lo, self.hi)).distinct()
        # A price also decides the return of the next trading day.
        reached = self.cal.join(F.broadcast(days.withColumnRenamed("date", "prev_trading_day")), "prev_trading_day", "left_semi").select("date")
        months = months_of(days.unionByName(reached.where(F.col("date") <= self.hi)))
        old, old_excluded = self.all_returns, snapshots.read_snapshot(self.spark, self.root, "excluded")
        old_touched, old_others = old(months), old(sorted(set(month_parts(self.spark, self.root, ALL_RETURNS)) - set(months)))
        if months:
            self.refresh(months)
        excluded = self.excluded()
        moved = snapshots.write_snapshot(
            excluded.exceptAll(old_excluded).unionByName(old_excluded.exceptAll(excluded)), self.root, "moved_symbols"
        )
        before, after = old_touched, self.all_returns(months)
        if not moved.isEmpty():
            elsewhere = old_others.join(F.broadcast(moved), "symbol", "left_semi")
            before, after = before.unionByName(elsewhere), after.unionByName(elsewhere)
        differences = return_differences(ops.without_symbols(before, old_excluded), ops.without_symbols(after, excluded))
        differences = snapshots.write_snapshot(differences, self.root, "restatements")
        stale = months_of(differences)
        if stale:
            write_months(ops.without_symbols(self.all_returns(stale), excluded), stale, self.root, DAILY_RETURNS)
        return differences

    def published(self) -> DataFrame:
        return self._read(DAILY_RETURNS, self.RETURNS)


def return_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Symbols and dates whose rows of ``symbol, date, ret`` differ, as counts and means; repeated rows count, NULL equals NULL."""
    side = lambda rows, s: rows.select("symbol", "date", "ret", F.lit(s).alias("side"))
    ret = lambda s: F.when(F.col("side") == s, F.struct("ret"))
    sorted_returns = lambda s: F.array_sort(F.collect_list(ret(s)))
    both = side(old, "old").unionByName(side(new, "new")).groupBy("symbol", "date").agg(
        sorted_returns("old").alias("old"), sorted_returns("new").alias("new"),
        F.avg(F.when(F.col("side") == "old", F.col("ret"))).alias("old_ret"), F.avg(F.when(F.col("side") == "new", F.col("ret"))).alias("new_ret"),
    )
    return both.where(F.col("old") != F.col("new")).select(
        "symbol", "date", F.size("old").cast("bigint").alias("n_old"), F.size("new").cast("bigint").alias("n_new"), "old_ret", "new_ret"
    )


def return_restatements(spark: SparkSession, base: str, lo: str = WINDOW_START, hi: str = "2021-10-29", root: str | None = None) -> DataFrame:
    """Bring the daily returns of ``[lo, hi]`` up to date after the vendor files landed, and report every return this changes.

    Each side has its own exclusions, so a symbol that the new quotes exclude or admit is reported with all its dates.
    """
    t = MarketTables(spark, base)
    quotes = MonthlyQuotes(t.quotes(), root or snapshots.run_folder(spark, "return_restatements"))
    returns = MonthlyReturns(quotes, t, lo, hi)
    returns.build()
    return returns.update(quotes.load(t.quote_lines()))


# -- the same results restated in DuckDB SQL, for tests -------------------

LOAD_QUOTES_BY_MONTH_SQL = f"""
WITH merged AS ({LOAD_QUOTE_FILES_SQL}), {CLASSIFIED_LINES_CTE},
w AS (SELECT DISTINCT ticker, date FROM v),
n AS (
  SELECT date_trunc('month', date) AS month, 1 AS b, CASE WHEN EXISTS (SELECT 1 FROM w WHERE w.ticker = q.ticker AND w.date = q.date) THEN 1 ELSE 0 END AS r, 0 AS l, 0 AS a
  FROM eod_quotes q
  UNION ALL SELECT date_trunc('month', date), 0, 0, 1, 0 FROM w
  UNION ALL SELECT date_trunc('month', date), 0, 0, 0, 1 FROM merged
)
SELECT CAST(month AS DATE) AS month, CAST(sum(b) AS BIGINT) AS n_before, CAST(sum(r) AS BIGINT) AS n_replaced, CAST(sum(l) AS BIGINT) AS n_loaded,
       CAST(sum(a) AS BIGINT) AS n_after, sum(l) > 0 AS touched
FROM n GROUP BY 1"""

_OLD_RETURNS = f"WITH {database_path_cte('2015-01-01', '2021-10-29', 'eod_quotes')} SELECT * FROM rets"
_NEW_RETURNS = f"WITH merged AS ({LOAD_QUOTE_FILES_SQL}), {database_path_cte('2015-01-01', '2021-10-29', 'merged')} SELECT * FROM rets"

RETURN_RESTATEMENTS_SQL = f"""
WITH sides AS (SELECT symbol, date, ret, 0 AS new FROM ({_OLD_RETURNS}) UNION ALL SELECT symbol, date, ret, 1 FROM ({_NEW_RETURNS})),
g AS (
  SELECT symbol, date, count(*) FILTER (new = 0) AS n_old, count(*) FILTER (new = 1) AS n_new,
         avg(ret) FILTER (new = 0) AS old_ret, avg(ret) FILTER (new = 1) AS new_ret,
         list_sort(list(coalesce(ret, -9)) FILTER (new = 0)) AS o, list_sort(list(coalesce(ret, -9)) FILTER (new = 1)) AS n
  FROM sides GROUP BY symbol, date
)
SELECT symbol, date, n_old, n_new, old_ret, new_ret FROM g WHERE o IS DISTINCT FROM n"""
