"""Consecutive numbers for sorted rows without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.sources import snapshots


def number_rows(rows: DataFrame, order: list[Column], root: str, name: str, number: str = "rank") -> DataFrame:
    """``rows`` with the place of each in the order, from 1.

    The rows are range partitioned and sorted once, each row's position inside its sorted
    partition is taken from its generated id, and the partition sizes give the offsets.  The
    sorted rows are written once so that the ids stay fixed.
    """
    ranked = snapshots.write_snapshot(rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), root, name)
    part = F.shiftright(F.col("_id"), 33)
    pos = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ranked.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.sum("_n").over(before).alias("_off")).fillna(0, ["_off"])
    return ranked.join(F.broadcast(offsets), part == F.col("_part")).select((F.col("_off") + pos + 1).alias(number), *rows.columns)
