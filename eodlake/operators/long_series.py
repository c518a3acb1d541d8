"""Running values over series too long for one task.

A window over a whole series puts the series into one task.  Here the series is cut
into blocks of time that run side by side; what the blocks before it add up to is
then carried into each block.  Only one row per block meets in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How values are folded within a block, and how two folded values are combined (NULL is "none so far").
FOLDS = {
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "product": (F.product, lambda a, b: F.coalesce(a * b, a, b)),
}


def running_value(rows: DataFrame, name: str, how: str, value: Column, order: str, unit: str, keys=()) -> DataFrame:
    """Add ``name``: ``value`` folded over all rows of the same ``keys`` up to this one by ``order``.

    ``how`` is ``max``, ``sum`` or ``product``; ``order`` is a date or timestamp column and
    ``unit`` the length of a block, such as ``minute`` or ``year``.  Rows with equal ``order``
    count for each other.  Rows without one come first.
    """
    fold, combine = FOLDS[how]
    parts = [*keys, "_block"]
    cut = rows.withColumn("_block", F.date_trunc(unit, F.col(order))).withColumn("_value", value)
    totals = cut.groupBy(*parts).agg(fold("_value").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*[F.col(c).alias(f"_of_{c}") for c in parts], fold("_total").over(earlier).alias("_carried"))
    within = cut.withColumn("_within", fold("_value").over(Window.partitionBy(*parts).orderBy(order)))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in parts]
    return within.join(carried, same).select(*[F.col(c) for c in rows.columns if c != name], combine(F.col("_carried"), F.col("_within")).alias(name))
