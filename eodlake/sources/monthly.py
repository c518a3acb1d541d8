"""Tables stored in one part per calendar month, so that a change rewrites only the months it touches.

A write stores the new parts beside the old ones and then publishes a new version of the
table's list of parts.  Until then readers see the old list, so a write that stops half-way
changes nothing and can be repeated.  Parts are never changed or removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eodlake.sources import snapshots

MONTH = "month"


def month_parts(spark: SparkSession, root: str, name: str) -> dict[dt.date, str]:
    """Folder of each stored month that has rows; empty if nothing is stored yet."""
    listed = snapshots.read_snapshot(spark, root, f"{name}_parts")
    return {} if listed is None else {r.month: r.part for r in listed.collect()}


def write_months(rows: DataFrame, months: list[dt.date] | None, root: str, name: str, by: str = "date") -> None:
    """Make ``rows`` the whole content of ``months``, given by their first days; other months stay as they are.

    Without ``months`` the rows are the whole table.  A month is written in parts of a size that
    suits the session, however many rows it has.
    """
    spark = rows.sparkSession
    version = f"{root}/{name}/{uuid.uuid4().hex}"
    rows.withColumn(MONTH, F.trunc(by, "month")).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(version)
    parts = {} if months is None else {m: p for m, p in month_parts(spark, root, name).items() if m not in set(months)}
    parts |= {dt.date.fromisoformat(f.split("=")[1]): f"{version}/{f}" for f in snapshots.folders(spark, version) if f.startswith(f"{MONTH}=")}
    snapshots.write_snapshot(spark.createDataFrame(sorted(parts.items()), "month date, part string"), root, f"{name}_parts")


def read_months(spark: SparkSession, root: str, name: str, schema: StructType, months: list[dt.date] | None = None) -> DataFrame:
    """The stored rows of ``months`` (of all without them); only their files are read, and later writes do not change the result."""
    parts = month_parts(spark, root, name)
    wanted = sorted(p for m, p in parts.items() if months is None or m in set(months))
    return spark.read.schema(schema).parquet(*wanted) if wanted else spark.createDataFrame([], schema)
