"""The analysis path: complete symbols on a dense, gap-filled grid of returns.

Prices are the distinct rows of quotes and index levels from the base day
(the last session day before the start) to the end.  A symbol is kept if its
rows, every date counted, reach 99% of the session days in the window; its
cells average repeated prices; runs of at most three empty cells carry the
last price forward; returns follow; symbols with a return above 100% are
dropped.  Daily series use trading days, monthly series month-end trading
days.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.operators import calendar as calendar_ops
from eodlake.operators.dense import dense_series, price_cells
from eodlake.operators.reshape import pivot_wide
from eodlake.plans.database_path import WINDOW_END, WINDOW_START, annualized_sql, annualized_table
from eodlake.plans.sql_fragments import DENSE_PATH_CTE, dense_path_cte
from eodlake.sources import snapshots
from eodlake.sources.csv_files import write_csv
from eodlake.sources.tables import MarketTables, index_prices, quote_prices

DEFAULT_BENCHMARK = "MKTTR"


class AnalysisPath:
    """Frames of the analysis path for one window and sampling (daily or month-end)."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        start: str = WINDOW_START,
        end: str = WINDOW_END,
        kind: str = "trading",
        min_complete: float = 0.99,
        max_gap: int = 3,
        max_return: float = 1.0,
    ):
        self.spark = spark
        self.tables = MarketTables(spark, base)
        self.start, self.end, self.kind = start, end, kind
        self.min_complete, self.max_gap, self.max_return = min_complete, max_gap, max_return
        self.cal = calendar_ops.trading_calendar(self.tables.holidays(), *calendar_ops.covering(start, end))
        self.days = calendar_ops.session_days(self.cal, kind)

    @cached_property
    def bounds(self) -> calendar_ops.Bounds:
        return calendar_ops.window_bounds(self.cal, self.start, self.end, self.kind)

    def raw_prices(self) -> DataFrame:
        """Quote and index rows from the base day to the end (literal filter, pushed down)."""
        lo = self.bounds.base or self.bounds.start
        hi = self.end
        q = quote_prices(self.tables.quotes().where(F.col("date").between(lo, hi)))
        i = index_prices(self.tables.indices().where(F.col("date").between(lo, hi)))
        rows = i.unionByName(q)
        if self.kind != "trading":
            rows = rows.join(F.broadcast(self.days.select("date")), "date", "left_semi")
        return rows

    @cached_property
    def n_rows(self) -> int:
        """Rows of both price tables, counted from the files' metadata."""
        return self.tables.quotes().count() + self.tables.indices().count()

    def cells(self) -> DataFrame:
        return price_cells(self.raw_prices(), ["symbol"], self.n_rows)

    def completeness(self) -> DataFrame:
        c = self.cells().groupBy("symbol").agg(F.sum("n_rows").alias("n_rows"))
        pct = F.try_divide(F.col("n_rows").cast("double"), F.lit(float(self.bounds.n_days)))
        return c.select(
            "symbol",
            "n_rows",
            pct.alias("pct_complete"),
            F.coalesce(pct >= self.min_complete, F.lit(False)).alias("passes"),
        )

    def grid(self, screen: bool) -> DataFrame:
        b = self.bounds
        if b.hi_idx is None or b.lo_idx is None:
            empty = self.cells().limit(0)
            return empty.select(
                "symbol", "date",
                F.lit(None).cast("int").alias("idx"),
                F.lit(None).cast("double").alias("raw"),
                F.lit(None).cast("double").alias("price"),
                F.lit(None).cast("boolean").alias("filled"),
                F.lit(None).cast("double").alias("ret"),
                F.lit(None).cast("boolean").alias("has_ret"),
            )
        ret_from = b.lo_idx + 1 if b.base is not None else b.lo_idx
        return dense_series(
            self.cells(),
            self.days,
            ["symbol"],
            b.lo_idx,
            b.hi_idx,
            b.n_days,
            ret_from,
            min_complete=self.min_complete,
            max_gap=self.max_gap,
            max_return=self.max_return if screen else None,
        )

    def price_panel(self) -> DataFrame:
        return self.grid(False).select("symbol", "date", F.col("raw").alias("adj_close"))

    def filled_panel(self) -> DataFrame:
        return self.grid(False).select("symbol", "date", F.col("price").alias("adj_close"), "filled")

    def unscreened_returns(self) -> DataFrame:
        return self.grid(False).where("has_ret").select("symbol", "date", "ret")

    def returns(self) -> DataFrame:
        return self.grid(True).where("has_ret").select("symbol", "date", "ret")


# -- queries -----------------------------------------------------------------


def dense_symbol_completeness(
    spark: SparkSession, base: str, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Each symbol's completeness as the analysis path screens it."""
    return AnalysisPath(spark, base, start, end).completeness()


def dense_price_panel(
    spark: SparkSession, base: str, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Complete symbols on every trading day, one averaged price per cell."""
    return AnalysisPath(spark, base, start, end).price_panel()


def filled_price_panel(
    spark: SparkSession, base: str, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """The dense panel with runs of at most three empty days carried forward."""
    return AnalysisPath(spark, base, start, end).filled_panel()


def dense_returns(
    spark: SparkSession, base: str, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Simple daily returns on the filled grid, before the outlier screen."""
    return AnalysisPath(spark, base, start, end).unscreened_returns()


def max_return_per_symbol(
    spark: SparkSession, base: str, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Each complete symbol's largest daily return and whether it passes the screen."""
    r = AnalysisPath(spark, base, start, end).unscreened_returns()
    return r.groupBy("symbol").agg(F.max("ret").alias("max_ret")).select(
        "symbol", "max_ret", (F.col("max_ret").isNull() | (F.col("max_ret") <= 1.0)).alias("passes")
    )


def dense_return_matrix(
    spark: SparkSession, base: str, out: str | None = None, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """The analysis path's return matrix; also written wide as CSV.

    The long matrix is stored once; the wide CSV and the result read it.
    """
    run = snapshots.run_folder(spark, "return_matrix")
    r = snapshots.write_snapshot(AnalysisPath(spark, base, start, end).returns(), run, "returns")
    write_csv(pivot_wide(r, "ret"), out or f"{run}/csv")
    return r


def export_return_matrix_csv(
    spark: SparkSession, base: str, out: str | None = None, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """The analysis path's returns as a wide CSV: the date, then one column per symbol."""
    run = snapshots.run_folder(spark, "return_matrix_csv")
    r = snapshots.write_snapshot(AnalysisPath(spark, base, start, end).returns(), run, "returns")
    wide = pivot_wide(r, "ret")
    write_csv(wide, out or f"{run}/csv")
    return wide


def monthly_returns(spark: SparkSession, base: str) -> DataFrame:
    """The analysis path on month-end trading days."""
    return AnalysisPath(spark, base, kind="eom").returns()


def monthly_annualized_returns(spark: SparkSession, base: str) -> DataFrame:
    """Annualized monthly returns: 12 periods per year."""
    return annualized_table(monthly_returns(spark, base), ["symbol"], 12.0)


def return_series(spark: SparkSession, base: str, benchmark: str = DEFAULT_BENCHMARK) -> DataFrame:
    """Benchmark and asset returns on one date axis, labelled by role."""
    r = AnalysisPath(spark, base).returns()
    role = F.when(F.col("symbol") == benchmark, "benchmark").otherwise("asset")
    return r.select("symbol", "date", role.alias("role"), "ret")


def sample_symbols(
    spark: SparkSession, base: str, n: int = 12, seed: int = 100, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """A repeatable sample of ``n`` clean symbols other than the benchmark.

    Symbols are ordered by a seeded hash of their text, which does not depend
    on partitioning, and the first ``n`` are taken (a top-k per task, merged).
    """
    symbols = (
        AnalysisPath(spark, base).returns().select("symbol").distinct().where(F.col("symbol") != benchmark)
    )
    key = F.xxhash64(F.lit(int(seed)), F.col("symbol"))
    return symbols.orderBy(key, "symbol").limit(int(n)).select("symbol")


def holdout_split(spark: SparkSession, base: str, h: int = 253) -> DataFrame:
    """Training days and the last ``h`` held-out trading days of the return panel.

    Every kept symbol has one row per trading day of the window, so the
    panel's distinct dates are the window's trading days and the cut is a
    session number, known without scanning the panel.
    """
    p = AnalysisPath(spark, base)
    cut = p.bounds.hi_idx - int(h) if p.bounds.hi_idx is not None else 0
    g = p.grid(True).where("has_ret")
    return g.select("symbol", "date", "ret", F.when(F.col("idx") > cut, "test").otherwise("train").alias("split"))


# -- the same results restated in DuckDB SQL, for tests -------------------


DENSE_SYMBOL_COMPLETENESS_SQL = (
    "WITH" + DENSE_PATH_CTE + " SELECT symbol, n_rows, pct_complete, pct_complete >= 0.99 AS passes FROM dcompl"
)
DENSE_PRICE_PANEL_SQL = "WITH" + DENSE_PATH_CTE + " SELECT symbol, date, raw AS adj_close FROM filled"
FILLED_PRICE_PANEL_SQL = "WITH" + DENSE_PATH_CTE + " SELECT symbol, date, price AS adj_close, filled FROM filled"
DENSE_RETURNS_SQL = "WITH" + DENSE_PATH_CTE + " SELECT symbol, date, ret FROM dret_grid"
MAX_RETURN_SQL = (
    "WITH" + DENSE_PATH_CTE + """
SELECT symbol, max(ret) AS max_ret, max(ret) IS NULL OR max(ret) <= 1.0 AS passes FROM dret_grid GROUP BY symbol"""
)
RETURN_MATRIX_SQL = "WITH" + DENSE_PATH_CTE + " SELECT symbol, date, ret FROM screened"
MONTHLY_RETURNS_SQL = "WITH" + dense_path_cte("eom") + " SELECT symbol, date, ret FROM screened"
MONTHLY_ANNUALIZED_SQL = "WITH" + dense_path_cte("eom") + annualized_sql("screened", 12)
RETURN_SERIES_SQL = (
    "WITH" + DENSE_PATH_CTE + """
SELECT symbol, date, CASE WHEN symbol = 'MKTTR' THEN 'benchmark' ELSE 'asset' END AS role, ret FROM screened"""
)
HOLDOUT_SPLIT_SQL = (
    "WITH" + DENSE_PATH_CTE + """,
dd AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS back FROM (SELECT DISTINCT date FROM screened))
SELECT s.symbol, s.date, s.ret, CASE WHEN dd.back <= 253 THEN 'test' ELSE 'train' END AS split
FROM screened s JOIN dd USING (date)"""
)
