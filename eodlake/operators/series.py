"""Running series per symbol: wealth, drawdown and relative performance.

Each is a running window over one symbol's dates; the partitions are the
symbols, whose series the dense grid bounds by the session days.  Wealth and
drawdown can also run in blocks of time, for series too long for one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.operators.long_series import running_value
from eodlake.operators.stats import benchmark_pairs


def _running(keys: list[str]):
    return Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)


def cumulative_series(returns: DataFrame, keys=("symbol",), block: str | None = None) -> DataFrame:
    """Running compounded wealth; NULL returns count as 0 so wealth carries forward.

    With ``block``, such as ``year``, each series is cut into blocks of that length.
    """
    keys = list(keys)
    growth = F.lit(1.0) + F.coalesce(F.col("ret"), F.lit(0.0))
    if block:
        run = running_value(returns.select(*keys, "date", "ret"), "wealth", "product", growth, "date", block, keys)
        return run.select(*keys, "date", "wealth", (F.col("wealth") - 1).alias("cum_return"))
    wealth = F.product(growth).over(_running(keys))
    return returns.select(*keys, "date", wealth.alias("wealth")).withColumn(
        "cum_return", F.col("wealth") - 1
    )


def drawdown_series(wealth: DataFrame, keys=("symbol",), block: str | None = None) -> DataFrame:
    """Drawdown from the running peak, the peak floored at the starting wealth 1; ``block`` as in ``cumulative_series``."""
    keys = list(keys)
    if block:
        run = running_value(wealth.select(*keys, "date", "wealth"), "peak", "max", F.col("wealth"), "date", block, keys)
        return run.select(*keys, "date", (F.col("wealth") / F.greatest(F.lit(1.0), F.col("peak")) - 1).alias("drawdown"))
    peak = F.greatest(F.lit(1.0), F.max("wealth").over(_running(keys)))
    return wealth.select(*keys, "date", (F.col("wealth") / peak - 1).alias("drawdown"))


def relative_performance(returns: DataFrame, benchmark: str) -> DataFrame:
    """Running product of the asset over the running product of the benchmark.

    Both products run over the dates where the two returns exist.
    """
    pairs = benchmark_pairs(returns, benchmark)
    w = _running(["symbol"])
    pa = F.product(F.lit(1.0) + F.col("ra")).over(w)
    pb = F.product(F.lit(1.0) + F.col("rb")).over(w)
    return pairs.select("symbol", "date", F.try_divide(pa, pb).alias("relative"))


def calendar_returns(returns: DataFrame) -> DataFrame:
    """``n_returns`` and compounded return per symbol and month, with the year's; NULL returns are left out."""
    months = returns.groupBy("symbol", F.year("date").alias("y"), F.month("date").alias("m")).agg(
        F.count("ret").alias("n_returns"), (F.product(1 + F.col("ret")) - 1).alias("month_ret")
    )
    year = F.product(1 + F.col("month_ret")).over(Window.partitionBy("symbol", "y")) - 1
    return months.withColumn("year_ret", year)


def drawdown_episodes(drawdowns: DataFrame, least: float = 1e-9) -> DataFrame:
    """One row per unbroken run of a symbol's dates with a drawdown below ``-least``."""
    by_date = Window.partitionBy("symbol").orderBy("date")
    numbered = drawdowns.select("symbol", "date", "drawdown", F.row_number().over(by_date).alias("day"), F.lead("date").over(by_date).alias("next"))
    # Days under water less their own count stay the same within a run.
    run = F.col("day") - F.row_number().over(by_date)
    under = numbered.filter(F.col("drawdown") < -least).withColumn("run", run)
    under = under.withColumn("depth", F.min("drawdown").over(Window.partitionBy("symbol", "run")))
    low = F.col("drawdown") <= F.col("depth") + least
    return (
        under.groupBy("symbol", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.min(F.when(low, F.col("date"))).alias("trough_date"),
            F.max_by("next", "date").alias("recovery_date"),
            F.min("drawdown").alias("depth"),
            F.count("*").alias("n_days"),
            (F.min(F.when(low, F.col("day"))) - F.min("day") + 1).cast("long").alias("days_to_trough"),
        )
        .drop("run")
    )


def rolling_risk(returns: DataFrame, width: int, benchmark: str, periods: float = 252.0) -> DataFrame:
    """Deviation and beta over each day and the ``width - 1`` days before it.

    ``returns`` has a row for every symbol and trading day.  The benchmark is one row per day.
    """
    bench = returns.filter(F.col("symbol") == benchmark).select("date", F.col("ret").alias("bench"))
    paired = returns.join(F.broadcast(bench), "date", "left").withColumn("both", F.when(F.col("ret").isNotNull(), F.col("bench")))
    by_date = Window.partitionBy("symbol").orderBy("date")
    last = by_date.rowsBetween(1 - width, 0)
    moving = F.min("both").over(last) < F.max("both").over(last)
    return (
        paired.select(
            "symbol",
            "date",
            F.count("ret").over(last).alias("n_returns"),
            (F.stddev_samp("ret").over(last) * F.sqrt(F.lit(periods))).alias("ann_stddev"),
            F.when(moving, F.regr_slope("ret", "both").over(last)).alias("beta"),
            F.row_number().over(by_date).alias("day"),
        )
        .filter(F.col("day") >= width)
        .drop("day")
    )
