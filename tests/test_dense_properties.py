"""The dense grid against a plain-Python statement of the rules, on random series."""

import datetime as dt
import random

from pyspark.sql import functions as F

from eodlake.operators.dense import dense_series, price_cells
from eodlake.plans.analysis_path import AnalysisPath

D0 = dt.date(2020, 1, 1)


def brute(cells, n, max_gap=3):
    """Fill, flag and returns of one series over session days 1..n."""
    price = [cells.get(i) for i in range(1, n + 1)]
    filled = list(price)
    flag = [False] * n
    i = 0
    while i < n:
        if price[i] is None:
            j = i
            while j < n and price[j] is None:
                j += 1
            if i > 0 and j - i <= max_gap:
                for k in range(i, j):
                    filled[k] = price[i - 1]
                    flag[k] = True
            i = j
        else:
            i += 1
    rets = [None]
    for k in range(1, n):
        a, b = filled[k], filled[k - 1]
        rets.append(None if a is None or b is None or b == 0 else a / b - 1)
    return price, filled, flag, rets


def test_random_series_match_plain_rules(spark):
    rnd = random.Random(11)
    n = 40
    rows, expected = [], {}
    for s in range(300):
        sym = f"S{s:03d}"
        cells = {}
        for i in range(1, n + 1):
            u = rnd.random()
            if u < 0.35:
                continue
            px = rnd.choice([None, 0.0]) if u < 0.42 else round(rnd.uniform(1, 3), 2)
            cells[i] = px
            rows.append((sym, D0 + dt.timedelta(days=i - 1), px))
            if rnd.random() < 0.1:
                rows.append((sym, D0 + dt.timedelta(days=i - 1), px))  # repeated row
        expected[sym] = brute(cells, n)
    df = spark.createDataFrame(rows, "symbol string, date date, adj_close double")
    days = spark.createDataFrame([(D0 + dt.timedelta(days=i - 1), i) for i in range(1, n + 1)], "date date, idx int")
    cells = price_cells(df, ["symbol"]).withColumn("n_rows", F.lit(10**6))
    got = dense_series(cells, days, ["symbol"], 1, n, n, 2).collect()
    by = {}
    for r in got:
        by.setdefault(r["symbol"], {})[r["idx"]] = r
    assert set(by) == set(expected)
    for sym, (raw, filled, flag, rets) in expected.items():
        series = by[sym]
        assert sorted(series) == list(range(1, n + 1))
        for i in range(1, n + 1):
            r = series[i]
            assert r["raw"] == raw[i - 1], (sym, i)
            assert r["price"] == filled[i - 1], (sym, i)
            assert r["filled"] == flag[i - 1], (sym, i)
            e = rets[i - 1]
            if i >= 2:
                if e is None:
                    assert r["ret"] is None, (sym, i)
                else:
                    assert abs(r["ret"] - e) <= 1e-12, (sym, i)
            assert r["has_ret"] == (i >= 2)


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, AnalysisPath(spark, sf0001).returns().collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, AnalysisPath(spark, sf0001).returns().collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many
