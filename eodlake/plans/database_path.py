"""The database path: window, exclusions, clean snapshot, returns and exports.

Quotes and index levels of the analysis window are unioned without identical
rows; tickers below 99% completeness are excluded; returns are taken against
the previous trading day without filling gaps; symbols with a return above
100% are excluded in a second pass; prices and then returns are rebuilt and
exported per trading day.  Dropping a whole symbol never changes another
symbol's returns, so two passes reach the fixed point.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodlake.functions.columns import annualized_return, annualized_stddev, safe_ratio_minus_one, sharpe_ratio
from eodlake.operators import calendar as calendar_ops
from eodlake.operators import prices as ops
from eodlake.operators.ranking import number_rows
from eodlake.operators.valuation import last_known_prices
from eodlake.plans.sql_fragments import CALENDAR_CTE, DATABASE_PATH_CTE, pairs_cte, price_window_cte
from eodlake.sources import snapshots
from eodlake.sources.csv_files import write_csv
from eodlake.sources.tables import MarketTables, index_prices, quote_prices
from eodlake.sources.wide_csv import read_wide_csv, write_wide_csv

WINDOW_START = "2015-01-01"
WINDOW_END = "2020-12-31"
EXTRACT_START = "2014-12-31"


class DatabasePath:
    """Lazily built frames of the database path over one table folder."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        start: str = WINDOW_START,
        end: str = WINDOW_END,
        quotes: DataFrame | None = None,
    ):
        self.spark = spark
        self.tables = MarketTables(spark, base)
        self.quotes = self.tables.quotes() if quotes is None else quotes
        self.start, self.end = start, end
        self.cal = calendar_ops.trading_calendar(self.tables.holidays(), *calendar_ops.covering(start, end))
        self._root = None

    @property
    def root(self) -> str:
        if self._root is None:
            self._root = snapshots.run_folder(self.spark, "database_path")
        return self._root

    @cached_property
    def n_days(self) -> int:
        return calendar_ops.window_bounds(self.cal, self.start, self.end).n_days

    def trading_days(self) -> DataFrame:
        return self.cal.where(
            (F.col("trading") == 1) & F.col("date").between(self.start, self.end)
        ).select("date")

    def month_end_days(self) -> DataFrame:
        return self.cal.where(
            (F.col("eom") == 1) & F.col("date").between(self.start, self.end)
        ).select("date")

    def prices(self) -> DataFrame:
        return ops.price_window(self.quotes, self.tables.indices(), self.start, self.end)

    def completeness(self) -> DataFrame:
        return ops.ticker_completeness(self.quotes, self.start, self.end, self.n_days)

    def incomplete(self) -> DataFrame:
        return ops.incomplete_exclusions(self.completeness())

    @cached_property
    def stored_incomplete(self) -> DataFrame:
        """The incomplete tickers written once; they feed several frames."""
        return snapshots.write_snapshot(self.incomplete(), self.root, "incomplete")

    def clean_with(self, excluded: DataFrame) -> DataFrame:
        return ops.without_symbols(self.prices(), excluded)

    def pairs_with(self, excluded: DataFrame) -> DataFrame:
        return ops.previous_price_pairs(self.clean_with(excluded), self.cal)

    def returns_with(self, excluded: DataFrame) -> DataFrame:
        return ops.daily_returns(self.pairs_with(excluded))

    @cached_property
    def first_clean(self) -> DataFrame:
        """Clean prices without the incomplete tickers, stored once."""
        return snapshots.write_snapshot(self.clean_with(self.stored_incomplete), self.root, "clean_prices")

    @cached_property
    def first_returns(self) -> DataFrame:
        """Returns of the first clean prices, stored once; the outlier screen reads them."""
        r = ops.daily_returns(ops.previous_price_pairs(self.first_clean, self.cal))
        return snapshots.write_snapshot(r, self.root, "daily_returns")

    def outliers(self) -> DataFrame:
        return ops.outlier_exclusions(self.first_returns)

    def exclusions(self) -> DataFrame:
        return ops.combine_exclusions(self.stored_incomplete, self.outliers())

    @cached_property
    def stored_exclusions(self) -> DataFrame:
        """The exclusion list written once as a keyed table and read back."""
        return snapshots.write_snapshot(self.exclusions(), self.root, "exclusions")

    def clean(self) -> DataFrame:
        """Clean prices without every excluded symbol.

        Removing whole symbols changes no other symbol's rows, so this is the
        stored first pass less the outlier symbols, not a second pass over
        the quote table.
        """
        return ops.without_symbols(self.first_clean, self.stored_exclusions)

    def returns(self) -> DataFrame:
        """Returns without every excluded symbol (the first pass less outliers)."""
        return ops.without_symbols(self.first_returns, self.stored_exclusions)


# -- queries -----------------------------------------------------------------


def build_trading_calendar(
    spark: SparkSession, base: str, lo=calendar_ops.DEFAULT_LO, hi=calendar_ops.DEFAULT_HI
) -> DataFrame:
    """Trading calendar from the holiday list, written as a table."""
    cal = calendar_ops.trading_calendar(MarketTables(spark, base).holidays(), lo, hi)
    root = snapshots.run_folder(spark, "calendar")
    return snapshots.write_snapshot(calendar_ops.public_calendar(cal), root, "custom_calendar")


def month_end_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Each month's last trading day, last calendar day and trading-day count."""
    cal = calendar_ops.trading_calendar(MarketTables(spark, base).holidays())
    return calendar_ops.month_end_calendar(cal)


def extract_price_window(spark: SparkSession, base: str, lo=EXTRACT_START, hi=WINDOW_END) -> DataFrame:
    """Stock and index prices of a window as one long table without identical rows."""
    t = MarketTables(spark, base)
    return ops.price_window(t.quotes(), t.indices(), lo, hi)


def symbol_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Each quoted ticker's row count and share of the window's trading days."""
    return DatabasePath(spark, base).completeness()


def incomplete_exclusions(spark: SparkSession, base: str) -> DataFrame:
    """Quoted tickers below 99% completeness, with the reason text."""
    return DatabasePath(spark, base).incomplete()


def outlier_exclusions(spark: SparkSession, base: str) -> DataFrame:
    """Symbols with a daily return above 100% once incomplete tickers are gone."""
    return DatabasePath(spark, base).outliers()


def exclusion_list(spark: SparkSession, base: str) -> DataFrame:
    """Completeness and outlier exclusions as one keyed table, first reason kept."""
    return DatabasePath(spark, base).stored_exclusions


def exclusion_evidence(spark: SparkSession, base: str, prefix: str = "Return") -> DataFrame:
    """Why symbols were excluded for reasons that start with ``prefix``: completeness, outliers and the largest return."""
    p = DatabasePath(spark, base)
    wanted = p.stored_exclusions.filter(F.col("reason").startswith(prefix)).select("symbol", "reason")
    pairs = ops.previous_price_pairs(p.prices().join(wanted.select("symbol"), "symbol", "left_semi"), p.cal)
    rated = pairs.withColumn("ret", safe_ratio_minus_one(F.col("adj_close"), F.col("prev_adj_close")))
    # The smallest of these is the largest return, then the earliest date, then the lowest price.
    order = F.struct((-F.col("ret")).alias("low"), "date", "adj_close", "prev_adj_close")
    shown = rated.groupBy("symbol").agg(
        F.count(F.when(F.col("ret") > 1.0, 1)).alias("n_outliers"), F.min(F.when(F.col("ret").isNotNull(), order)).alias("top")
    )
    complete = p.completeness().select(F.col("ticker").alias("symbol"), "pct_complete")
    return wanted.join(complete, "symbol", "left").join(shown, "symbol", "left").select(
        "symbol",
        "reason",
        "pct_complete",
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
        (-F.col("top.low")).alias("max_ret"),
        F.col("top.date").alias("max_ret_date"),
        "top.prev_adj_close",
        "top.adj_close",
    )


def clean_prices(spark: SparkSession, base: str, excluded: DataFrame | None = None) -> DataFrame:
    """Window prices of stocks and indices without excluded symbols.

    ``excluded`` has a column ``symbol``; by default the exclusion list is computed.
    """
    p = DatabasePath(spark, base)
    return p.clean() if excluded is None else p.clean_with(excluded)


def previous_price_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Each clean price paired with the symbol's prices on the previous trading day."""
    p = DatabasePath(spark, base)
    return ops.previous_price_pairs(p.clean(), p.cal)


def sql_daily_returns(spark: SparkSession, base: str, excluded: DataFrame | None = None) -> DataFrame:
    """Returns of clean prices against the previous trading day, gaps not filled; ``excluded`` as in ``clean_prices``."""
    p = DatabasePath(spark, base)
    return p.returns() if excluded is None else p.returns_with(excluded)


def return_summary(spark: SparkSession, base: str) -> DataFrame:
    """Overall minimum, mean and maximum return before the outlier screen."""
    p = DatabasePath(spark, base)
    r = p.first_returns.where(F.col("ret").isNotNull())
    return r.agg(
        F.min("ret").alias("min_ret"),
        F.avg("ret").alias("avg_ret"),
        F.max("ret").alias("max_ret"),
        F.count("*").alias("n_returns"),
    )


def top_returns(spark: SparkSession, base: str, k: int | None = None) -> DataFrame:
    """Returns ranked from the largest down, before the outlier screen.

    With ``k`` this is a top-k: each task keeps its best ``k`` rows and only
    those are merged.  Without it every row is ranked.
    """
    p = DatabasePath(spark, base)
    r = p.first_returns.where(F.col("ret").isNotNull())
    order = [F.col("ret").desc(), F.col("symbol").asc(), F.col("date").asc()]
    if k is not None:
        top = r.orderBy(*order).limit(int(k))
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "symbol", "date", "ret")
    return number_rows(r.select("symbol", "date", "ret"), order, snapshots.run_folder(spark, "top_returns"), "sorted")


def export_daily_prices(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean prices on every trading day of the window, empty days kept; CSV written."""
    p = DatabasePath(spark, base)
    df = ops.on_every_day(p.clean(), p.trading_days(), "adj_close")
    write_csv(df, out or snapshots.run_folder(spark, "export_daily_prices"))
    return df


def export_monthly_prices(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean prices on every month-end trading day, empty days kept; CSV written."""
    p = DatabasePath(spark, base)
    df = ops.on_every_day(p.clean(), p.month_end_days(), "adj_close")
    write_csv(df, out or snapshots.run_folder(spark, "export_monthly_prices"))
    return df


def export_daily_returns(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean daily returns on every trading day, empty days kept; CSV written."""
    p = DatabasePath(spark, base)
    df = ops.on_every_day(p.returns(), p.trading_days(), "ret")
    write_csv(df, out or snapshots.run_folder(spark, "export_daily_returns"))
    return df


def month_end_prices(spark: SparkSession, base: str) -> DataFrame:
    """Clean prices dated on month-end trading days."""
    p = DatabasePath(spark, base)
    return p.clean().join(F.broadcast(p.month_end_days()), "date", "left_semi").select(
        "symbol", "date", "adj_close"
    )


def monthly_price_stats(spark: SparkSession, base: str) -> DataFrame:
    """Minimum, mean, maximum and sample deviation of prices per symbol and month."""
    c = DatabasePath(spark, base).clean()
    return c.groupBy("symbol", F.year("date").alias("y"), F.month("date").alias("m")).agg(
        F.min("adj_close").alias("min_adj_close"),
        F.avg("adj_close").alias("avg_adj_close"),
        F.max("adj_close").alias("max_adj_close"),
        F.stddev_samp("adj_close").alias("std_adj_close"),
        F.count("adj_close").alias("n_prices"),
    )


def mean_price_per_day(spark: SparkSession, base: str) -> DataFrame:
    """One price per symbol and day: the mean of its distinct prices."""
    w = extract_price_window(spark, base)
    has_null = F.max(F.col("adj_close").isNull().cast("int"))
    return w.groupBy("symbol", "date").agg(
        F.when(has_null == 0, F.avg("adj_close")).alias("adj_close"),
        F.count("*").alias("n_prices"),
    )


def panel_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows, symbols, dates, repeated keys and missing prices of the clean panel."""
    c = DatabasePath(spark, base).clean()
    per_key = c.groupBy("symbol", "date").agg(
        F.count("*").alias("n"), F.count_if(F.col("adj_close").isNull()).alias("nulls")
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_distinct("symbol").alias("n_symbols"),
        F.count_distinct("date").alias("n_dates"),
        F.count_if(F.col("n") > 1).alias("n_duplicate_keys"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("n_null_prices"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )


def annualized_table(returns: DataFrame, keys: list[str], scale: float = 252.0) -> DataFrame:
    """Annualized return, deviation and Sharpe ratio per key over non-NULL returns."""
    agg = returns.groupBy(*keys).agg(
        F.count("ret").alias("n_returns"),
        F.product(F.lit(1.0) + F.col("ret")).alias("_prod"),
        F.stddev_samp("ret").alias("_sd"),
    )
    ann = annualized_return(F.col("_prod"), F.col("n_returns"), scale)
    sd = annualized_stddev(F.col("_sd"), F.col("n_returns"), scale)
    return agg.select(
        *keys,
        "n_returns",
        ann.alias("ann_return"),
        sd.alias("ann_stddev"),
        sharpe_ratio(ann, sd).alias("sharpe"),
    )


def clean_symbol_sharpe(spark: SparkSession, base: str) -> DataFrame:
    """Annualized return, deviation and Sharpe ratio of each clean symbol."""
    return annualized_table(DatabasePath(spark, base).returns(), ["symbol"])


def refresh_after_exclusions(
    spark: SparkSession, base: str, excluded: DataFrame | None = None, root: str | None = None
) -> DataFrame:
    """Rebuild the price snapshot, then the return snapshot from it.

    Each snapshot is published as a new complete version, so readers see the
    old or the new one; a rerun rebuilds from the inputs.
    """
    p = DatabasePath(spark, base)
    excluded = p.stored_exclusions if excluded is None else excluded
    root = root or snapshots.run_folder(spark, "refresh")
    prices = snapshots.write_snapshot(p.clean_with(excluded), root, "clean_prices")
    returns = ops.daily_returns(ops.previous_price_pairs(prices, p.cal))
    return snapshots.write_snapshot(returns, root, "daily_returns")


def sql_return_exports(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The database path end to end, with every table and export written.

    Exclusions of incomplete tickers, prices and returns without them, the
    outlier exclusions appended, prices and then returns refreshed, and the
    three CSV exports.  Returns the daily return export.
    """
    p = DatabasePath(spark, base)
    root = root or snapshots.run_folder(spark, "sql_return_exports")
    first = snapshots.write_snapshot(
        p.stored_incomplete.select(F.col("ticker").alias("symbol"), "reason"), root, "exclusions"
    )
    prices = snapshots.write_snapshot(p.clean_with(first), root, "clean_prices")
    returns = snapshots.write_snapshot(
        ops.daily_returns(ops.previous_price_pairs(prices, p.cal)), root, "daily_returns"
    )
    listed = snapshots.write_snapshot(
        ops.combine_exclusions(first, ops.outlier_exclusions(returns)), root, "exclusions"
    )
    prices = snapshots.write_snapshot(p.clean_with(listed), root, "clean_prices")
    returns = snapshots.write_snapshot(
        ops.daily_returns(ops.previous_price_pairs(prices, p.cal)), root, "daily_returns"
    )
    daily_prices = ops.on_every_day(prices, p.trading_days(), "adj_close")
    monthly_prices = ops.on_every_day(prices, p.month_end_days(), "adj_close")
    daily_returns = ops.on_every_day(returns, p.trading_days(), "ret")
    write_csv(daily_prices, f"{root}/export_daily_prices")
    write_csv(monthly_prices, f"{root}/export_monthly_prices")
    write_csv(daily_returns, f"{root}/export_daily_returns")
    return daily_returns


def wide_price_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Clean prices as one row per date and one column per symbol, sorted.

    The column list is the sorted distinct symbols (one value per column);
    repeated prices for one symbol and day are averaged.
    """
    from eodlake.operators.reshape import pivot_wide

    return pivot_wide(DatabasePath(spark, base).clean(), "adj_close")


def export_wide_price_files(spark: SparkSession, base: str, max_columns: int = 1600, out: str | None = None) -> DataFrame:
    """Clean prices as wide CSV files of at most ``max_columns`` columns, and the cells read back from them."""
    run = snapshots.run_folder(spark, "wide_prices")
    has_null = F.max(F.col("adj_close").isNull().cast("int"))
    prices = DatabasePath(spark, base).clean().groupBy("symbol", "date").agg(F.when(has_null == 0, F.avg("adj_close")).alias("adj_close"))
    path = out or f"{run}/csv"
    write_wide_csv(snapshots.write_snapshot(prices, run, "prices"), "adj_close", path, run, max_columns)
    return read_wide_csv(spark, path, "adj_close")


def month_end_valuation_prices(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's last known price at every month end, and its age in days; no symbol is excluded."""
    t = MarketTables(spark, base)
    prices = index_prices(t.indices()).unionByName(quote_prices(t.quotes())).dropna()
    daily = prices.groupBy("symbol", "date").agg(F.expr("avg(DISTINCT adj_close)").alias("adj_close"))
    return last_known_prices(daily, calendar_ops.trading_calendar(t.holidays()))


# -- the same results restated in DuckDB SQL, for tests -------------------


TRADING_CALENDAR_SQL = (
    "WITH" + CALENDAR_CTE + """
SELECT date, y, m, d, dow, CAST(trading AS SMALLINT) AS trading, CAST(eom AS SMALLINT) AS eom,
       prev_trading_day, month_end FROM cal"""
)

MONTH_END_CALENDAR_SQL = (
    "WITH" + CALENDAR_CTE + """
SELECT y, m, max(date) AS last_trading_day, max(month_end) AS month_end, count(*) AS n_trading_days
FROM cal WHERE trading = 1 GROUP BY y, m"""
)

PRICE_WINDOW_SQL = "WITH" + price_window_cte("w", "2014-12-31", "2020-12-31") + " SELECT * FROM w"

SYMBOL_COMPLETENESS_SQL = (
    "WITH" + DATABASE_PATH_CTE + """
SELECT ticker, price_count, pct_complete, pct_complete >= 0.99 AS passes FROM compl"""
)

INCOMPLETE_EXCLUSIONS_SQL = "WITH" + DATABASE_PATH_CTE + " SELECT ticker, reason FROM incompl"

OUTLIER_EXCLUSIONS_SQL = "WITH" + DATABASE_PATH_CTE + " SELECT symbol, reason FROM outl"

EXCLUSION_LIST_SQL = "WITH" + DATABASE_PATH_CTE + " SELECT symbol, reason FROM excl"

CLEAN_PRICES_SQL = "WITH" + DATABASE_PATH_CTE + " SELECT symbol, date, adj_close FROM clean"

PREVIOUS_PRICE_PAIRS_SQL = "WITH" + DATABASE_PATH_CTE + " SELECT * FROM pairs"

DAILY_RETURNS_SQL = "WITH" + DATABASE_PATH_CTE + " SELECT symbol, date, ret FROM rets"

RETURN_SUMMARY_SQL = (
    "WITH" + DATABASE_PATH_CTE + """
SELECT min(ret) AS min_ret, avg(ret) AS avg_ret, max(ret) AS max_ret, count(ret) AS n_returns FROM ret1"""
)

TOP_RETURNS_SQL = (
    "WITH" + DATABASE_PATH_CTE + """
SELECT row_number() OVER (ORDER BY ret DESC, symbol, date) AS rank, symbol, date, ret
FROM ret1 WHERE ret IS NOT NULL"""
)


def _every_day_sql(rows: str, value: str, flag: str) -> str:
    return (
        "WITH" + DATABASE_PATH_CTE + f"""
,
wanted AS (SELECT date FROM cal WHERE {flag} = 1 AND y BETWEEN 2015 AND 2020)
SELECT symbol, date, {value} FROM {rows} SEMI JOIN wanted USING (date)
UNION ALL
SELECT NULL, date, NULL FROM wanted ANTI JOIN {rows} USING (date)"""
    )


EXPORT_DAILY_PRICES_SQL = _every_day_sql("clean", "adj_close", "trading")
EXPORT_MONTHLY_PRICES_SQL = _every_day_sql("clean", "adj_close", "eom")
EXPORT_DAILY_RETURNS_SQL = _every_day_sql("rets", "ret", "trading")

MONTH_END_PRICES_SQL = (
    "WITH" + DATABASE_PATH_CTE + """
SELECT c.symbol, c.date, c.adj_close FROM clean c JOIN cal ON cal.date = c.date WHERE cal.eom = 1"""
)

MONTHLY_PRICE_STATS_SQL = (
    "WITH" + DATABASE_PATH_CTE + """
SELECT symbol, CAST(year(date) AS INTEGER) AS y, CAST(month(date) AS INTEGER) AS m,
       min(adj_close) AS min_adj_close, avg(adj_close) AS avg_adj_close, max(adj_close) AS max_adj_close,
       stddev_samp(adj_close) AS std_adj_close, count(adj_close) AS n_prices
FROM clean GROUP BY symbol, y, m"""
)

MEAN_PRICE_PER_DAY_SQL = (
    "WITH" + price_window_cte("w", "2014-12-31", "2020-12-31") + """
SELECT symbol, date, CASE WHEN count(adj_close) = count(*) THEN avg(adj_close) END AS adj_close,
       count(*) AS n_prices
FROM w GROUP BY symbol, date"""
)

PANEL_PROFILE_SQL = (
    "WITH" + DATABASE_PATH_CTE + """
SELECT count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols, count(DISTINCT date) AS n_dates,
       (SELECT count(*) FROM (SELECT symbol, date FROM clean GROUP BY symbol, date HAVING count(*) > 1)) AS n_duplicate_keys,
       count(*) - count(adj_close) AS n_null_prices, min(date) AS min_date, max(date) AS max_date
FROM clean"""
)


def annualized_sql(rows: str, scale: int) -> str:
    """Annualized return, deviation and Sharpe ratio per symbol over ``rows``."""
    return f"""
SELECT symbol, count(ret) AS n_returns,
  CASE WHEN count(ret) > 0 AND product(1 + ret) >= 0 THEN pow(product(1 + ret), {scale}.0 / count(ret)) - 1 END AS ann_return,
  CASE WHEN count(ret) >= 2 THEN stddev_samp(ret) * sqrt({scale}.0) END AS ann_stddev,
  CASE WHEN count(ret) >= 2 AND stddev_samp(ret) <> 0 AND count(ret) > 0 AND product(1 + ret) >= 0
       THEN (pow(product(1 + ret), {scale}.0 / count(ret)) - 1) / (stddev_samp(ret) * sqrt({scale}.0)) END AS sharpe
FROM {rows} GROUP BY symbol"""


CLEAN_SYMBOL_SHARPE_SQL = "WITH" + DATABASE_PATH_CTE + annualized_sql("rets", 252)

EXCLUSION_EVIDENCE_SQL = (
    "WITH" + DATABASE_PATH_CTE + "," + pairs_cte("shown", "win") + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ret DESC NULLS LAST, date, adj_close) AS k FROM shown)
SELECT e.symbol, e.reason, c.pct_complete, (SELECT count(*) FROM shown s WHERE s.symbol = e.symbol AND s.ret > 1) AS n_outliers,
       r.ret AS max_ret, r.date AS max_ret_date, r.prev_adj_close, r.adj_close
FROM excl e LEFT JOIN compl c ON c.ticker = e.symbol LEFT JOIN ranked r ON r.symbol = e.symbol AND r.k = 1 AND r.ret IS NOT NULL
WHERE e.reason LIKE 'Return%'"""
)

EXPORT_WIDE_PRICES_SQL = (
    "WITH" + DATABASE_PATH_CTE + """,
names AS (SELECT symbol, row_number() OVER (ORDER BY symbol) - 1 AS i FROM (SELECT DISTINCT symbol FROM clean)),
daily AS (SELECT symbol, date, CASE WHEN count(adj_close) = count(*) THEN avg(adj_close) END AS adj_close FROM clean GROUP BY symbol, date)
SELECT CAST(1 + i // 1599 AS INTEGER) AS file_no, CAST(2 + i % 1599 AS INTEGER) AS column_no, n.symbol, d.date, adj_close
FROM names n CROSS JOIN (SELECT DISTINCT date FROM clean) d LEFT JOIN daily ON daily.symbol = n.symbol AND daily.date = d.date"""
)

MONTH_END_VALUATION_SQL = (
    "WITH" + CALENDAR_CTE + "," + price_window_cte("every", "1900-01-01", "2999-12-31") + """,
daily AS (SELECT symbol, date, avg(adj_close) AS adj_close FROM every WHERE adj_close IS NOT NULL GROUP BY symbol, date),
ends AS (SELECT date AS month_end FROM cal WHERE eom = 1),
last AS (SELECT symbol, month_end, max(date) AS price_date FROM daily JOIN ends ON date <= month_end GROUP BY symbol, month_end)
SELECT l.symbol, month_end, price_date, adj_close, CAST(month_end - price_date AS INTEGER) AS age_days
FROM last l JOIN daily d ON d.symbol = l.symbol AND d.date = price_date"""
)
