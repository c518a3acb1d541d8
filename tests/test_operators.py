"""Small hand-checkable cases for the operators."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from eodlake.functions.columns import student_t_quantile_975, student_t_two_sided_p
from eodlake.operators import calendar as cal_ops
from eodlake.operators import prices as price_ops
from eodlake.operators.dense import dense_series, price_cells

D = dt.date


def holidays(spark, rows):
    return spark.createDataFrame(rows, "holiday_date date, name string, closure string")


def test_previous_trading_day_and_month_end(spark):
    # Made-up closures: 2018-03-30 is a full closure, 2015-01-01 too.
    h = holidays(spark, [(D(2018, 3, 30), "Spring", "full"), (D(2015, 1, 1), "New Year", "full"),
                         (D(2018, 3, 29), "Eve", "early")])
    c = {r["date"]: r for r in cal_ops.trading_calendar(h, "2014-12-31", "2018-12-31").collect()}
    assert c[D(2014, 12, 31)]["prev_trading_day"] is None
    assert c[D(2015, 1, 2)]["prev_trading_day"] == D(2014, 12, 31)
    assert c[D(2015, 1, 3)]["prev_trading_day"] == D(2015, 1, 2)
    assert c[D(2015, 1, 5)]["prev_trading_day"] == D(2015, 1, 2)
    assert c[D(2018, 3, 29)]["trading"] == 1 and c[D(2018, 3, 29)]["eom"] == 1
    assert c[D(2018, 3, 30)]["trading"] == 0
    assert c[D(2018, 3, 30)]["month_end"] == D(2018, 3, 31)
    assert c[D(2015, 1, 3)]["dow"] == "Sat"
    per_month = {}
    for r in c.values():
        per_month[(r["y"], r["m"])] = per_month.get((r["y"], r["m"]), 0) + r["eom"]
    assert set(per_month.values()) == {1}


def _dense(spark, prices):
    rows = [("S", D(2020, 1, 1) + dt.timedelta(days=i), p) for i, p in enumerate(prices) if p is not None]
    cells = spark.createDataFrame(rows, "symbol string, date date, adj_close double")
    cells = price_cells(cells, ["symbol"]).withColumn("n_rows", F.lit(1000))
    days = spark.createDataFrame(
        [(D(2020, 1, 1) + dt.timedelta(days=i), i + 1) for i in range(len(prices))], "date date, idx int"
    )
    n = len(prices)
    g = dense_series(cells, days, ["symbol"], 1, n, n - 1, 2)
    return sorted(g.collect(), key=lambda r: r["idx"])


def test_fill_pattern(spark):
    pattern = [None, 1.0, None, None, None, 2.0, None, None, None, None, 3.0, None, None]
    g = _dense(spark, pattern)
    assert [r["price"] for r in g] == [None, 1, 1, 1, 1, 2, None, None, None, None, 3, 3, 3]
    assert [r["raw"] for r in g] == pattern
    assert [r["filled"] for r in g] == [False, False, True, True, True, False, False, False, False, False, False, True, True]


def test_two_return_paths(spark):
    g = _dense(spark, [100.0, 110.0, None, 121.0])
    rets = [r["ret"] for r in g if r["has_ret"]]
    assert rets[0] == pytest.approx(0.1) and rets[1] == 0.0 and rets[2] == pytest.approx(0.1)
    cal = spark.createDataFrame(
        [(D(2020, 1, 1) + dt.timedelta(days=i), D(2020, 1, 1) + dt.timedelta(days=i - 1)) for i in range(4)],
        "date date, prev_trading_day date",
    )
    clean = spark.createDataFrame(
        [("S", D(2020, 1, 1), 100.0), ("S", D(2020, 1, 2), 110.0), ("S", D(2020, 1, 4), 121.0)],
        "symbol string, date date, adj_close double",
    )
    r = price_ops.daily_returns(price_ops.previous_price_pairs(clean, cal)).collect()
    assert len(r) == 1 and r[0]["ret"] == pytest.approx(0.1)


def test_zero_and_null_prices_give_null_returns(spark):
    g = _dense(spark, [0.0, 5.0, 5.0])
    rets = [r["ret"] for r in g if r["has_ret"]]
    assert rets == [None, 0.0]


def test_outlier_limit_is_strict(spark):
    r = spark.createDataFrame(
        [("A", D(2020, 1, 2), 20.0 / 10 - 1), ("B", D(2020, 1, 2), 20.01 / 10 - 1), ("C", D(2020, 1, 2), 1 / 10 - 1),
         ("D", D(2020, 1, 2), None)],
        "symbol string, date date, ret double",
    )
    assert [x["symbol"] for x in price_ops.outlier_exclusions(r).collect()] == ["B"]


def test_duplicates_union_then_average(spark):
    q = spark.createDataFrame(
        [("S", D(2020, 1, 2), 10.0), ("S", D(2020, 1, 2), 10.0), ("S", D(2020, 1, 2), 13.0)],
        "ticker string, date date, adj_close float",
    )
    i = spark.createDataFrame([], "symbol string, date date, adj_close float")
    w = price_ops.price_window(q, i, "2020-01-01", "2020-01-31")
    assert sorted(r["adj_close"] for r in w.collect()) == [10.0, 13.0]
    c = price_cells(w, ["symbol"]).collect()
    assert c[0]["price"] == pytest.approx(11.5) and c[0]["n_rows"] == 2
    with_null = w.unionByName(spark.createDataFrame([("S", D(2020, 1, 2), None)], w.schema))
    c = price_cells(with_null, ["symbol"]).collect()
    assert c[0]["price"] is None and c[0]["n_rows"] == 3


def test_empty_day_export(spark):
    rows = spark.createDataFrame([("S", D(2020, 1, 2), 1.0)], "symbol string, date date, adj_close double")
    days = spark.createDataFrame([(D(2020, 1, 2),), (D(2020, 1, 3),)], "date date")
    out = sorted(price_ops.on_every_day(rows, days, "adj_close").collect(), key=lambda r: r["date"])
    assert [tuple(r) for r in out] == [("S", D(2020, 1, 2), 1.0), (None, D(2020, 1, 3), None)]


def test_exclusions_first_reason_wins(spark):
    inc = spark.createDataFrame([("A", price_ops.INCOMPLETE_REASON)], "ticker string, reason string")
    out = spark.createDataFrame([("A", price_ops.OUTLIER_REASON), ("B", price_ops.OUTLIER_REASON)], "symbol string, reason string")
    once = price_ops.combine_exclusions(inc, out)
    twice = price_ops.combine_exclusions(once, out)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert dict(map(tuple, once.collect())) == {"A": price_ops.INCOMPLETE_REASON, "B": price_ops.OUTLIER_REASON}


def _returns(spark, values, symbol="A"):
    return spark.createDataFrame(
        [(symbol, D(2020, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)],
        "symbol string, date date, ret double",
    )


def test_student_t(spark):
    df = spark.createDataFrame([(10,)], "df int")
    q = df.select(student_t_quantile_975(F.col("df"))).first()[0]
    assert q == pytest.approx(2.228138852, abs=1e-8)
    t = 2.228138852
    rho = t / math.sqrt(10 + t * t)
    p = spark.createDataFrame([(rho, 12)], "rho double, n int").select(
        student_t_two_sided_p(F.col("rho"), F.col("n"))
    ).first()[0]
    assert p == pytest.approx(0.05, abs=1e-8)


def test_key_list_join_salted_path_matches_broadcast(spark):
    from eodlake.operators.joins import join_key_list

    rows = spark.createDataFrame(
        [("A", D(2020, 1, d), float(d)) for d in range(1, 29)] + [("B", D(2020, 1, 1), 1.0), (None, D(2020, 1, 2), 2.0)],
        "symbol string, date date, adj_close double",
    )
    keys = spark.createDataFrame([("A",), (None,)], "symbol string")
    for how in ("left_anti", "left_semi"):
        small = sorted(map(tuple, join_key_list(rows, keys, ["symbol"], how).collect()), key=str)
        salted = sorted(map(tuple, join_key_list(rows, keys, ["symbol"], how, max_broadcast=0).collect()), key=str)
        assert small == salted
    assert {r["symbol"] for r in join_key_list(rows, keys, ["symbol"], "left_anti", max_broadcast=0).collect()} == {"B", None}
