"""Statistics of any run of months from monthly summaries that can be added up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.columns import annualized_return, annualized_stddev, sharpe_ratio

SUMS = ["n", "total", "squares", "n_both", "own", "bench", "own_bench", "bench_squares"]


def monthly_summaries(returns: DataFrame, benchmark: str) -> DataFrame:
    """Per symbol and month: count, growth, sums, extremes, and sums of products with the benchmark's returns of the same days."""
    bench = returns.where((F.col("symbol") == benchmark) & F.col("ret").isNotNull()).select("date", F.col("ret").alias("b"))
    # The benchmark has one row per date, so its size is bounded by the calendar.
    rows = returns.join(F.broadcast(bench), "date", "left")
    r, b = F.col("ret"), F.when(F.col("ret").isNotNull(), F.col("b"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return rows.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.count("ret").alias("n"), F.product(F.lit(1.0) + F.coalesce(r, F.lit(0.0))).alias("growth"), total(r).alias("total"), total(r * r).alias("squares"),
        F.min("ret").alias("low"), F.max("ret").alias("high"), F.count(b).alias("n_both"), total(F.when(b.isNotNull(), r)).alias("own"),
        total(b).alias("bench"), total(r * b).alias("own_bench"), total(b * b).alias("bench_squares"), F.min(b).alias("bench_low"), F.max(b).alias("bench_high"),
    )


def holding_periods(summaries: DataFrame, periods_per_year: float = 252.0) -> DataFrame:
    """Return, risk and beta of every symbol for every run of months, from the summaries alone.

    Every month's summary joins the periods that start at or before it, and a running sum adds it to them.
    Returns vary far more than their means, so plain sums lose no precision.
    """
    starts = F.collect_set("month").over(Window.partitionBy("symbol"))
    started = F.explode(F.filter("starts", lambda m: m <= F.col("month")))
    joined = summaries.withColumn("starts", starts).withColumn("first_month", started)
    run = Window.partitionBy("symbol", "first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    added = joined.select(
        "symbol", "first_month", F.col("month").alias("last_month"), F.product("growth").over(run).alias("growth"), *[F.sum(c).over(run).alias(c) for c in SUMS],
        F.min("low").over(run).alias("low"), F.max("high").over(run).alias("high"), F.min("bench_low").over(run).alias("bench_low"), F.max("bench_high").over(run).alias("bench_high"),
    )
    n, m = F.col("n"), F.col("n_both")
    variance = F.greatest(F.col("squares") - F.col("total") * F.col("total") / n, F.lit(0.0)) / (n - 1)
    deviation = F.when(n > 1, F.when(F.col("low") < F.col("high"), F.sqrt(variance)).otherwise(0.0))
    ann, sd = annualized_return(F.col("growth"), n, periods_per_year), annualized_stddev(deviation, n, periods_per_year)
    slope = (F.col("own_bench") - F.col("own") * F.col("bench") / m) / (F.col("bench_squares") - F.col("bench") * F.col("bench") / m)
    return added.select(
        "symbol", "first_month", "last_month", n.alias("n_returns"), F.when(n > 0, F.col("growth") - 1).alias("total_return"),
        ann.alias("ann_return"), sd.alias("ann_stddev"), sharpe_ratio(ann, sd).alias("sharpe"),
        F.when((m > 1) & (F.col("bench_low") < F.col("bench_high")), slope).alias("beta"),
    )


def quoted_universe(quotes: DataFrame, log_registers: int = 14) -> DataFrame:
    """Rows, tickers and dates with quotes in every run of months.

    Tickers are estimated from one sketch per month, merged for each run; with ``2**14`` registers the
    standard error is 0.8 %.  A date belongs to one month, so the dates of months add up.
    """
    months = quotes.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg("ticker", log_registers).alias("tickers"), F.count_distinct("date").alias("n_dates")
    )
    starts = F.collect_set("month").over(Window.partitionBy())
    joined = months.withColumn("starts", starts).withColumn("first_month", F.explode(F.filter("starts", lambda m: m <= F.col("month"))))
    run = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "first_month",
        F.col("month").alias("last_month"),
        F.sum("n_rows").over(run).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("tickers").over(run)).alias("n_tickers"),
        F.sum("n_dates").over(run).alias("n_dates"),
    )
