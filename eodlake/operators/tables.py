"""Table maintenance expressed as DataFrame steps (results are stored as snapshots)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def update_from(target: DataFrame, source: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Replace ``column`` of ``target`` by the value of the keyed ``source`` row.

    Matched rows take the source value even when it is NULL; unmatched rows
    keep theirs.  ``source`` must hold one row per key.
    """
    src = source.select(*keys, F.col(column).alias("_new")).withColumn("_hit", F.lit(True))
    j = target.join(src, keys, "left")
    cols = [F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(column)).alias(column) if c == column else F.col(c) for c in target.columns]
    return j.select(*cols)


def add_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add nullable columns of the given SQL types, filled with NULL."""
    return df.select("*", *[F.lit(None).cast(t).alias(c) for c, t in columns.items()])
