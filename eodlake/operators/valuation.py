"""The last known price of each symbol at given days, across gaps of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known_prices(prices: DataFrame, cal: DataFrame) -> DataFrame:
    """Each symbol's latest price at every month-end trading day from its first price on, with the price's date and age.

    ``prices`` has one row per ``symbol, date``.  The prices between two month ends form a block, and only
    the last one of each block is carried forward, so a long series is read by many tasks and
    the carrying sees a row per month.  Prices after the last month end have no effect.
    """
    ends = cal.where(F.col("eom") == 1).select(F.col("date").alias("month_end"), F.row_number().over(Window.orderBy("date")).alias("number"))
    # For every calendar day the month end that is next, the day itself included.
    later = Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    following = cal.select("date", F.min(F.when(F.col("eom") == 1, F.col("date"))).over(later).alias("month_end"))
    following = following.join(F.broadcast(ends), "month_end").select("date", "number")
    first, count = cal.agg(F.min("date")).first()[0], ends.count()
    numbered = prices.join(F.broadcast(following), "date", "left").withColumn("number", F.when(F.col("date") < F.lit(first), 1).otherwise(F.col("number")))
    blocks = numbered.where(F.col("number").isNotNull()).groupBy("symbol", "number").agg(F.max(F.struct("date", "adj_close")).alias("last"))
    until = F.coalesce(F.lead("number").over(Window.partitionBy("symbol").orderBy("number")) - 1, F.lit(count))
    carried = blocks.withColumn("until", until).select("symbol", "last", F.explode(F.sequence("number", "until")).alias("number"))
    return carried.join(F.broadcast(ends), "number").select(
        "symbol",
        "month_end",
        F.col("last.date").alias("price_date"),
        F.col("last.adj_close").alias("adj_close"),
        F.date_diff("month_end", "last.date").alias("age_days"),
    )
