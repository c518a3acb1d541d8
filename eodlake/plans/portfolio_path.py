"""Fit and backtest many minimum-variance portfolios at once.

Each valid spec names assets, a benchmark, an analysis window, a number of
held-out trading days, a return target (or the benchmark's mean training
return) and optional weight bounds.  Its panel is the analysis path's return
matrix over its own window; the panels of all distinct windows are built in
one job.  Moments come from the training days on which every asset has a
return; weights are fitted on them and applied to the held-out days, and the
result is compared with the benchmark.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodlake.functions import optimize
from eodlake.operators import calendar as calendar_ops
from eodlake.operators import comoments
from eodlake.operators import portfolio as ops
from eodlake.operators.calendar import session_days
from eodlake.operators.ranking import number_rows
from eodlake.operators.tasks import spread
from eodlake.plans.analysis_path import DEFAULT_BENCHMARK, holdout_split
from eodlake.plans.database_path import annualized_table
from eodlake.sources import snapshots
from eodlake.sources.tables import MarketTables

SPEC_PARAMS = ["target_mode", "min_weight", "max_weight"]


class PortfolioPath:
    """Lazily built frames of the portfolio path over one table folder."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        root: str | None = None,
        specs: DataFrame | None = None,
        members: DataFrame | None = None,
        bounded: bool | None = None,
    ):
        """``specs`` and ``members`` take the place of the tables; ``bounded`` keeps only specs with or without bounds."""
        self.spark = spark
        # The panels and moments feed several consumers, so they are written
        # once (cutting lineage) and read back, like materialized views.
        self.root = root or snapshots.run_folder(spark, "portfolio")
        self.tables = MarketTables(spark, base)
        self.specs = self.tables.specs() if specs is None else specs
        self.given_members = self.tables.members() if members is None else members
        self.bounded = bounded
        r = self.specs.agg(F.min("start_date").alias("lo"), F.max("end_date").alias("hi")).first()
        lo = dt.date.fromisoformat(calendar_ops.DEFAULT_LO)
        hi = dt.date.fromisoformat(calendar_ops.DEFAULT_HI)
        # A month before the earliest start, so every window has its base day.
        lo = min(lo, r["lo"] - dt.timedelta(days=31)) if r["lo"] else lo
        hi = max(hi, r["hi"]) if r["hi"] else hi
        self.cal = snapshots.write_snapshot(
            calendar_ops.trading_calendar(self.tables.holidays(), lo, hi), self.root, "calendar"
        )

    @cached_property
    def validation(self) -> DataFrame:
        return ops.validate_specs(self.specs, self.given_members, self.tables.indices(), self.cal)

    @cached_property
    def valid_specs(self) -> DataFrame:
        ok = self.validation.where("valid").select("portfolio_id")
        wanted = self.specs if self.bounded is None else self.specs.where(F.col("min_weight").isNotNull() == self.bounded)
        return wanted.join(ok, "portfolio_id", "left_semi")

    @cached_property
    def spec_info(self) -> DataFrame:
        """Valid specs with their window's grid bounds and their test cut."""
        bounds = ops.window_bounds_frame(self.valid_specs.select(*ops.WINDOW).distinct(), self.cal)
        info = self.valid_specs.join(bounds, ops.WINDOW).select(
            "portfolio_id", *ops.WINDOW, "benchmark", "holdout_days", "target_return", *SPEC_PARAMS,
            "lo_date", "lo_idx", "hi_idx", "n_days", "ret_from",
            (F.col("hi_idx") - F.col("holdout_days")).alias("train_hi"),
        )
        # One row per spec, read by every later step: written once.
        return snapshots.write_snapshot(info, self.root, "spec_info")

    @cached_property
    def members(self) -> DataFrame:
        m = self.given_members.select("portfolio_id", F.col("ticker").alias("symbol")).distinct()
        return m.join(self.spec_info.select("portfolio_id"), "portfolio_id", "left_semi")

    @cached_property
    def panel(self) -> DataFrame:
        info = self.spec_info
        needed = (
            self.members.join(info.select("portfolio_id", *ops.WINDOW), "portfolio_id")
            .select(*ops.WINDOW, "symbol")
            .unionByName(info.select(*ops.WINDOW, F.col("benchmark").alias("symbol")))
            .distinct()
        )
        bounds = info.select(*ops.WINDOW, "lo_date", "lo_idx", "hi_idx", "n_days", "ret_from").distinct()
        window_symbols = snapshots.write_snapshot(needed.join(bounds, ops.WINDOW), self.root, "window_symbols")
        r = bounds.agg(F.min("lo_date").alias("lo"), F.max("end_date").alias("hi")).first()
        lo = r["lo"] or dt.date.fromisoformat(calendar_ops.DEFAULT_LO)
        hi = r["hi"] or lo
        panel = ops.window_panels(self.tables.quotes(), self.tables.indices(), self.cal, window_symbols, lo, hi)
        return snapshots.write_snapshot(panel, self.root, "spec_panels")

    @cached_property
    def assets(self) -> DataFrame:
        in_panel = self.panel.select(*ops.WINDOW, "symbol").distinct()
        return (
            self.members.join(self.spec_info.select("portfolio_id", *ops.WINDOW), "portfolio_id")
            .join(in_panel, ops.WINDOW + ["symbol"], "left_semi")
            .select("portfolio_id", "symbol")
        )

    @cached_property
    def n_asset_returns(self) -> int:
        """The most returns that the assets of all specs can have."""
        days = self.members.join(self.spec_info.select("portfolio_id", "n_days"), "portfolio_id")
        return days.agg(F.sum("n_days")).first()[0] or 0

    @cached_property
    def asset_returns(self) -> DataFrame:
        """Every asset return of every spec, with ``test`` marking held-out days."""
        info = self.spec_info.select("portfolio_id", *ops.WINDOW, "train_hi")
        series = [*ops.WINDOW, "symbol"]
        j = self.assets.join(info, "portfolio_id").join(spread(self.panel, series, self.n_asset_returns), series)
        return j.select("portfolio_id", "symbol", "date", "idx", "ret", (F.col("idx") > F.col("train_hi")).alias("test"))

    def benchmark_returns(self) -> DataFrame:
        info = self.spec_info.select("portfolio_id", *ops.WINDOW, F.col("benchmark").alias("symbol"), "train_hi")
        j = info.join(self.panel, ops.WINDOW + ["symbol"])
        return j.select("portfolio_id", "date", "idx", "ret", (F.col("idx") > F.col("train_hi")).alias("test"))

    @cached_property
    def moments(self) -> DataFrame:
        training = self.asset_returns.where(~F.col("test")).select("portfolio_id", "symbol", "idx", "ret")
        # A task can hold all pairs of a small portfolio; larger ones are split into blocks.
        largest = self.members.groupBy("portfolio_id").count().agg(F.max("count")).first()[0] or 0
        moments = ops.return_moments if largest <= comoments.SERIES_BLOCK else comoments.blocked_moments
        return snapshots.write_snapshot(moments(spread(training, ["portfolio_id"], self.n_asset_returns)), self.root, "moments")

    def targets(self) -> DataFrame:
        b = self.benchmark_returns().where(~F.col("test")).groupBy("portfolio_id").agg(
            F.avg("ret").alias("benchmark_mean"), F.count("ret").alias("n_returns")
        )
        j = self.spec_info.select("portfolio_id", "target_return").join(b, "portfolio_id", "left")
        return j.select(
            "portfolio_id",
            "benchmark_mean",
            F.coalesce(F.col("n_returns"), F.lit(0)).alias("n_returns"),
            F.coalesce(F.col("target_return"), F.col("benchmark_mean")).alias("target"),
        )

    @cached_property
    def weights(self) -> DataFrame:
        """Weights of every valid spec, or one row with the reason; solved once and stored."""
        params = self.spec_info.select("portfolio_id", *SPEC_PARAMS).join(self.targets().select("portfolio_id", "target"), "portfolio_id")
        problems = self.moments.join(params, "portfolio_id")
        solved = ops.solve_weights(problems)
        without = params.join(self.moments.select("portfolio_id").distinct(), "portfolio_id", "left_anti").select(
            "portfolio_id",
            F.lit(None).cast("string").alias("symbol"),
            F.lit(None).cast("double").alias("weight"),
            F.lit(optimize.NO_ASSETS).alias("status"),
        )
        return snapshots.write_snapshot(solved.unionByName(without), self.root, "weights")

    @cached_property
    def portfolio_returns(self) -> DataFrame:
        """Held-out daily returns of every fitted portfolio, stored."""
        test = self.asset_returns.where("test").select("portfolio_id", "symbol", "date", "ret")
        return snapshots.write_snapshot(ops.weighted_returns(self.weights, test), self.root, "portfolio_returns")

    @cached_property
    def periods(self) -> DataFrame:
        """The calendar quarters of each spec's held-out days, with the target known when they begin."""
        days = session_days(self.cal).withColumn("quarter", F.trunc("date", "quarter"))
        held_out = F.explode(F.sequence(F.col("train_hi") + 1, F.col("hi_idx").cast("long"))).alias("idx")
        periods = (
            self.spec_info.select("portfolio_id", held_out)
            .join(F.broadcast(days), "idx")
            .groupBy("portfolio_id", "quarter")
            .agg(F.min("date").alias("period_start"), F.min("idx").alias("first_idx"), F.count("*").alias("n_days"))
        )
        before = self.benchmark_returns().join(periods, "portfolio_id").where(F.col("idx") < F.col("first_idx"))
        mean = before.groupBy("portfolio_id", "quarter").agg(F.avg("ret").alias("benchmark_mean"))
        known = periods.join(mean, ["portfolio_id", "quarter"], "left").join(
            self.spec_info.select("portfolio_id", "target_return", *SPEC_PARAMS), "portfolio_id"
        )
        target = F.coalesce("target_return", "benchmark_mean")
        return snapshots.write_snapshot(known.withColumn("target", target), self.root, "periods")


# -- queries -----------------------------------------------------------------


def validate_portfolio_specs(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each spec with its member count and the first failing check; rejects written."""
    v = PortfolioPath(spark, base).validation
    root = root or snapshots.run_folder(spark, "portfolio_validation")
    snapshots.write_snapshot(v.where(~F.col("valid")), root, "rejected_specs")
    return v


def portfolio_return_moments(spark: SparkSession, base: str) -> DataFrame:
    """Training mean returns and return covariances of each portfolio's assets."""
    return PortfolioPath(spark, base).moments


def member_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Training-period correlation of every pair of assets in each portfolio."""
    return ops.correlations(PortfolioPath(spark, base).moments)


def benchmark_target_return(spark: SparkSession, base: str) -> DataFrame:
    """Each portfolio's daily return target: its own or its benchmark's mean."""
    return PortfolioPath(spark, base).targets()


def min_variance_weights(spark: SparkSession, base: str) -> DataFrame:
    """Minimum-variance weights of the unbounded portfolios, shorting allowed."""
    return PortfolioPath(spark, base, bounded=False).weights


def long_only_weights(spark: SparkSession, base: str) -> DataFrame:
    """Minimum-variance weights of the bounded portfolios."""
    return PortfolioPath(spark, base, bounded=True).weights


def portfolio_returns(spark: SparkSession, base: str) -> DataFrame:
    """Held-out daily returns of each fitted portfolio."""
    return PortfolioPath(spark, base).portfolio_returns


def _series(p: PortfolioPath, port: DataFrame) -> DataFrame:
    """Portfolio and benchmark held-out returns as ``(portfolio_id, series, date, ret)``."""
    bench = p.benchmark_returns().where("test").select("portfolio_id", "date", "ret")
    return port.select("portfolio_id", F.lit("portfolio").alias("series"), "date", "ret").unionByName(
        bench.select("portfolio_id", F.lit("benchmark").alias("series"), "date", "ret")
    )


def backtest_cumulative_series(spark: SparkSession, base: str) -> DataFrame:
    """Running compounded return of each portfolio and its benchmark over held-out days."""
    p = PortfolioPath(spark, base)
    port = p.portfolio_returns
    with_returns = port.select("portfolio_id").distinct()
    s = _series(p, port).join(with_returns, "portfolio_id", "left_semi")
    return ops.running_wealth(s, ["portfolio_id", "series"])


def backtest_drawdowns(spark: SparkSession, base: str) -> DataFrame:
    """Drawdown from the running peak and the worst drawdown, per portfolio and series."""
    return ops.drawdowns(backtest_cumulative_series(spark, base), ["portfolio_id", "series"])


def portfolio_backtests(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Held-out annualized return, deviation and Sharpe ratio of portfolio and benchmark.

    Writes the rejected specs, the weights and the held-out portfolio returns
    as snapshots, and computes the report from the written tables.
    """
    p = PortfolioPath(spark, base, root)
    snapshots.write_snapshot(p.validation.where(~F.col("valid")), p.root, "rejected_specs")
    status = p.weights.groupBy("portfolio_id").agg(F.first("status").alias("status"))
    series = ["portfolio", "benchmark"]
    frame = p.spec_info.select("portfolio_id").join(status, "portfolio_id", "left").select(
        "portfolio_id", "status", F.explode(F.array(*[F.lit(s) for s in series])).alias("series")
    )
    stats = annualized_table(_series(p, p.portfolio_returns), ["portfolio_id", "series"], 252.0)
    out = frame.join(stats, ["portfolio_id", "series"], "left")
    return out.select(
        "portfolio_id",
        "series",
        "status",
        F.coalesce(F.col("n_returns"), F.lit(0)).cast("bigint").alias("n"),
        "ann_return",
        "ann_stddev",
        "sharpe",
    )


def walk_forward_backtests(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Quarterly refits: weights fitted on all earlier returns, held for the quarter, against the benchmark.

    Writes the weights of every portfolio, period and symbol.  Returns are compounded over the
    period's days that have one, and NULL if none has.
    """
    p = PortfolioPath(spark, base, root)
    returns = p.asset_returns.select("portfolio_id", "symbol", "idx", "ret")
    period = ["portfolio_id", "period_start"]
    weights = snapshots.write_snapshot(
        ops.refit_weights(returns, p.periods.select(*period, "first_idx", "target", *SPEC_PARAMS), p.n_asset_returns), p.root, "period_weights"
    )
    quarters = p.periods.select(*period, "quarter")
    in_period = lambda rows: rows.where("test").withColumn("quarter", F.trunc("date", "quarter")).join(quarters, ["portfolio_id", "quarter"])
    compounded = F.product(F.lit(1.0) + F.col("ret")) - 1
    held = ops.weighted_returns(weights, in_period(p.asset_returns), tuple(period)).groupBy(*period).agg(compounded.alias("portfolio_return"))
    bench = in_period(p.benchmark_returns()).groupBy(*period).agg(compounded.alias("benchmark_return"))
    status = weights.select(*period, "status").distinct()
    out = p.periods.select(*period, "n_days").join(status, period).join(held, period, "left").join(bench, period, "left")
    return out.select(*period, "n_days", "status", "portfolio_return", "benchmark_return")


def turnover_between_specs(spark: SparkSession, base: str) -> DataFrame:
    """Weight changes and turnover between the successive fitted versions of each portfolio.

    Version 0 is the spec; its revisions follow by the time they were made.  A revision keeps the
    benchmark and the members.  All versions are fitted together, as specs of their own ids.
    """
    t = MarketTables(spark, base)
    settings = [*ops.WINDOW, "holdout_days", "target_mode", "target_return", "min_weight", "max_weight"]
    made = Window.partitionBy("portfolio_id").orderBy("created_at", "revision_id")
    revised = t.revisions().withColumn("version", F.row_number().over(made)).join(t.specs().select("portfolio_id", "benchmark"), "portfolio_id")
    first = t.specs().withColumn("revision_id", F.col("portfolio_id")).withColumn("version", F.lit(0))
    columns = ["portfolio_id", "revision_id", "version", "benchmark", *settings]
    root = snapshots.run_folder(spark, "turnover")
    # A revision's id may equal another portfolio's, so each version gets an id of its own; it is fixed once stored.
    both = first.select(columns).unionByName(revised.select(columns)).withColumn("revision_id", F.monotonically_increasing_id())
    versions = snapshots.write_snapshot(both, root, "versions")
    as_spec = F.col("revision_id").alias("portfolio_id")
    members = t.members().distinct().join(versions, "portfolio_id").select(as_spec, "ticker")
    p = PortfolioPath(spark, base, root, specs=versions.select(as_spec, "benchmark", *settings), members=members)
    fitted = p.weights.where(F.col("status") == optimize.OK).withColumnRenamed("portfolio_id", "revision_id")
    weights = fitted.join(versions.select("revision_id", "portfolio_id", "version"), "revision_id")
    return ops.weight_changes(weights.select("portfolio_id", "version", "symbol", "weight"))


def efficient_frontier(spark: SparkSession, base: str, k: int = 21) -> DataFrame:
    """Minimum deviation over a grid of return targets for each unbounded portfolio."""
    p = PortfolioPath(spark, base, bounded=False)
    traced = ops.efficient_frontier(p.moments, k)
    without = p.spec_info.select("portfolio_id").join(p.moments.select("portfolio_id").distinct(), "portfolio_id", "left_anti").select(
        "portfolio_id",
        F.lit(0).alias("k"),
        F.lit(None).cast("double").alias("target"),
        F.lit(None).cast("double").alias("stddev"),
        F.lit(optimize.NO_ASSETS).alias("status"),
    )
    return traced.unionByName(without)


def bounded_frontier(spark: SparkSession, base: str) -> DataFrame:
    """The whole efficient frontier of each portfolio with weight bounds, by its corner portfolios."""
    p = PortfolioPath(spark, base, bounded=True)
    bounds = p.spec_info.select("portfolio_id", "min_weight", "max_weight")
    traced = ops.bounded_frontier(p.moments.join(bounds, "portfolio_id"))
    missing = bounds.select("portfolio_id").join(p.moments.select("portfolio_id").distinct(), "portfolio_id", "left_anti")
    null = lambda kind: F.lit(None).cast(kind)
    return traced.unionByName(missing.select(
        "portfolio_id", F.lit(0).alias("corner"), null("string").alias("symbol"), null("double").alias("target"),
        null("double").alias("stddev"), null("double").alias("weight"), F.lit(optimize.NO_ASSETS).alias("status"),
    ))


def resampled_backtests(
    spark: SparkSession, base: str, draws: int = 1000, n: int = 12, seed: int = 100, benchmark: str = DEFAULT_BENCHMARK, root: str | None = None
) -> DataFrame:
    """The hold-out test on many random samples of clean symbols, each compared with the benchmark.

    Writes the weights of every draw and symbol.  A draw's held-out return is missing on days
    on which one of its symbols has none.
    """
    root = root or snapshots.run_folder(spark, "resampled_backtests")
    split = snapshots.write_snapshot(holdout_split(spark, base), root, "returns")
    symbols = split.select("symbol").distinct().where(F.col("symbol") != benchmark)
    eligible = number_rows(symbols, [F.col("symbol")], root, "eligible", "place")
    drawn = snapshots.write_snapshot(ops.random_draws(spark, draws, n, eligible.count(), seed).join(eligible, "place").drop("place"), root, "draws")
    # One list per symbol, as long as the calendar; every kept symbol has a row per trading day.
    dated = F.array_sort(F.collect_list(F.struct("date", "ret")))
    series = split.where("split = 'train'").groupBy("symbol").agg(F.transform(dated, lambda c: c["ret"]).alias("returns"))
    target = split.where((F.col("symbol") == benchmark) & (F.col("split") == "train")).agg(F.avg("ret")).first()[0]
    weights = snapshots.write_snapshot(ops.fit_draws(drawn.join(series, "symbol"), target), root, "weights")
    test = split.where("split = 'test'").select("symbol", "date", "ret")
    held_out = ops.weighted_returns(weights, drawn.join(test, "symbol"), ("draw",))
    stats = annualized_table(held_out, ["draw"]).drop("n_returns")
    bench = annualized_table(test.where(F.col("symbol") == benchmark), ["symbol"]).first()
    names = weights.groupBy("draw").agg(F.array_sort(F.collect_list("symbol")).alias("symbols"), F.first("status").alias("status"))
    report = names.join(stats, "draw", "left").withColumn("benchmark_sharpe", F.lit(bench and bench.sharpe).cast("double"))
    return report.select(
        "draw", "symbols", "status", "ann_return", "ann_stddev", "sharpe", "benchmark_sharpe", (F.col("sharpe") > F.col("benchmark_sharpe")).alias("beats")
    )


# -- the same results restated in DuckDB SQL, for tests -------------------

VALIDATE_PORTFOLIO_SPECS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(TIMESTAMP '2000-01-01', TIMESTAMP '2040-01-01', INTERVAL 1 DAY) t(d)
),
td AS (
  SELECT date FROM days
  WHERE isodow(date) <= 5 AND date NOT IN (SELECT holiday_date FROM market_holidays WHERE closure = 'full')
),
nm AS (SELECT portfolio_id, count(DISTINCT ticker) AS n FROM portfolio_members GROUP BY portfolio_id),
s AS (
  SELECT p.*, coalesce(nm.n, 0) AS n_members,
    (SELECT count(*) FROM td WHERE td.date BETWEEN p.start_date AND p.end_date) AS n_days
  FROM portfolio_specs p LEFT JOIN nm USING (portfolio_id)
),
r AS (
  SELECT portfolio_id, n_members,
    CASE
      WHEN start_date > end_date THEN 'window'
      WHEN benchmark NOT IN (SELECT symbol FROM eod_indices) THEN 'benchmark'
      WHEN target_mode NOT IN ('equality', 'at_least') THEN 'mode'
      WHEN n_members < 2 THEN 'members'
      WHEN (min_weight IS NULL) <> (max_weight IS NULL) OR min_weight > max_weight
           OR min_weight * n_members > 1 OR max_weight * n_members < 1 THEN 'bounds'
      WHEN holdout_days < 1 OR holdout_days >= n_days THEN 'holdout'
    END AS reason
  FROM s
)
SELECT portfolio_id, n_members, reason IS NULL AS valid, reason FROM r"""
