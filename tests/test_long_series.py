"""Running values in blocks against plain loops and the window versions."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from eodlake.operators.long_series import running_value
from eodlake.operators.series import cumulative_series, drawdown_series

DAY = dt.date(2019, 12, 1)


def returns(spark, n=200):
    rng = random.Random(3)
    value = lambda: rng.choice([None, 0.0, -1.0 if rng.random() < 0.02 else 0.1, rng.uniform(-0.2, 0.2)])
    rows = [(s, DAY + dt.timedelta(days=3 * i), value()) for s in ("A", "B", None) for i in range(n)]
    return spark.createDataFrame(rows + [("C", DAY, None)], "symbol string, date date, ret double").repartition(5)


@pytest.mark.parametrize("block", ["week", "month", "year"])
def test_wealth_and_drawdown_equal_the_window_version(spark, block):
    rows = returns(spark)
    wealth, blocked = cumulative_series(rows), cumulative_series(rows, block=block)
    for plain, other in ((wealth, blocked), (drawdown_series(wealth), drawdown_series(blocked, block=block))):
        assert plain.columns == other.columns
        a, b = ({(r.symbol, r.date): r[-1] for r in x.collect()} for x in (plain, other))
        assert a.keys() == b.keys() and len(a) == 601
        assert all(math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-12) for k in a)


@pytest.mark.parametrize("how", ["sum", "max"])
def test_one_series_with_ties_and_missing_values(spark, how):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, *(dt.datetime(2020, 1, 1, 0, m) for m in range(9))]), rng.choice([None, -3, 1, 2])) for i in range(60)]
    table = spark.createDataFrame(rows, "id int, at timestamp, x long")
    got = {r.id: r.run for r in running_value(table, "run", how, F.col("x"), "at", "minute").collect()}
    place = lambda at: at or dt.datetime.min
    for i, at, _ in rows:
        seen = [x for _, other, x in rows if place(other) <= place(at) and x is not None]
        assert got[i] == ({"sum": sum, "max": max}[how](seen) if seen else None)
    assert running_value(table.limit(0), "run", how, F.col("x"), "at", "minute").count() == 0


def test_no_task_holds_a_whole_series(spark):
    plan = running_value(returns(spark), "run", "sum", F.col("ret"), "date", "year", ["symbol"])._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # The only window over whole series reads one row per block.
    assert len(windows) == 2 and sum("_total" in line for line in windows) == 1
