"""Tasks that hold series in memory follow the number of rows, and long lists are not sent to every task."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from eodlake.operators.dense import price_cells
from eodlake.operators.tasks import ROWS_PER_TASK

DAY = dt.date(2020, 1, 6)


def test_price_cells_have_more_tasks_with_more_rows(spark):
    prices = spark.range(100).select(F.col("id").cast("string").alias("symbol"), F.lit(DAY).alias("date"), F.lit(1.0).alias("adj_close"))
    cells = price_cells(prices, ["symbol"], 70 * ROWS_PER_TASK)
    assert cells.rdd.getNumPartitions() == 70


def test_prices_are_dealt_out_before_repeated_ones_are_removed(spark):
    rows = [("A", DAY, 1.0), ("A", DAY, 1.0), ("A", DAY, 3.0), ("B", DAY, None)]
    prices = spark.createDataFrame(rows, "symbol string, date date, adj_close double")
    cells = price_cells(prices, ["symbol"], 70 * ROWS_PER_TASK)
    plan = [line.lstrip(" :+-") for line in cells._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    removal = max(k for k, line in enumerate(plan) if line.startswith("Aggregate"))
    assert plan[removal + 1].startswith("RepartitionByExpression") and plan[removal + 1].endswith(", 70")
    assert sorted(map(tuple, cells.collect())) == [("A", DAY, 2.0, 2), ("B", DAY, None, 1)]
