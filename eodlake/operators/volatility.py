"""Forecasts of the next month's deviation of daily returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY = 12


def volatility_forecasts(returns: DataFrame, months: int = 12, history: int = HISTORY) -> DataFrame:
    """The expected deviation of each symbol for each of the last ``months`` months, next to the actual and the previous one.

    A symbol's level is the mean logarithm of its deviations over the ``history`` months before.  How far
    deviations return to the level of all symbols is fitted anew for every month, over all symbols and
    earlier months, so nothing dated in or after a month decides its forecasts.  Months in which a symbol
    does not vary are left out.
    """
    monthly = returns.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(F.stddev_samp("ret").alias("actual"))
    number = F.year("month") * 12 + F.month("month")
    before = lambda n: Window.partitionBy("symbol").orderBy("number").rangeBetween(-n, -1)
    log = F.when(F.col("actual") > 0, F.log("actual"))
    rated = monthly.withColumn("number", number).select(
        "symbol", "month", "actual", log.alias("log"), F.avg(log).over(before(history)).alias("level"), F.max("actual").over(before(1)).alias("previous")
    )
    # The months of the calendar, not of the data, bound this list.
    last = sorted(r[0] for r in returns.select(F.trunc("date", "month")).distinct().collect())[-months:]
    if not last:
        return rated.limit(0).select("symbol", "month", F.col("level").alias("forecast"), "actual", "previous")
    forecast_months = F.array(*[F.lit(m) for m in last])
    known = rated.where("log IS NOT NULL AND level IS NOT NULL").select("month", "log", "level")
    known = known.withColumn("target", F.explode(F.filter(forecast_months, lambda m: m > F.col("month"))))
    fits = known.groupBy(F.col("target").alias("month")).agg(F.regr_slope("log", "level").alias("slope"), F.regr_intercept("log", "level").alias("start"))
    wanted = rated.where(F.col("month").isin(last) & (F.col("actual") > 0) & (F.col("previous") > 0)).join(F.broadcast(fits), "month", "left")
    fitted = F.coalesce(F.col("start") + F.col("slope") * F.col("level"), F.col("level"))
    return wanted.select("symbol", "month", F.exp(fitted).alias("forecast"), "actual", "previous")
