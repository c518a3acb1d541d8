"""Windows beyond the default range, text edge cases and solver statuses."""

import datetime as dt

import numpy as np
import pytest
from eodlake.operators import calendar as calendar_ops
from eodlake.operators.series import drawdown_episodes
from eodlake.plans import analysis_path, database_path
from eodlake.sources.csv_files import read_csv, write_csv
from eodlake.sources.quote_lines import DATE_PATTERN, DECIMAL_PATTERN


def test_calendar_covers_a_window_beyond_the_default_range(spark, sf0001):
    path = analysis_path.AnalysisPath(spark, sf0001, "2021-01-01", "2022-06-15")
    last = path.cal.where("trading = 1").agg({"date": "max"}).first()[0]
    assert last == dt.date(2022, 6, 30)
    assert path.bounds.n_days > 252 + 110
    assert database_path.DatabasePath(spark, sf0001, end="2022-06-15").trading_days().agg({"date": "max"}).first()[0] == dt.date(2022, 6, 15)
    assert calendar_ops.covering("2010-03-05", "2011-02-10") == (dt.date(2010, 2, 1), dt.date(2021, 12, 31))


def test_given_exclusions_replace_the_computed_list(spark, sf0001):
    none = spark.createDataFrame([], "symbol string")
    all_symbols = database_path.clean_prices(spark, sf0001, excluded=none).select("symbol").distinct()
    one = all_symbols.orderBy("symbol").limit(1)
    left = database_path.sql_daily_returns(spark, sf0001, excluded=one).select("symbol").distinct()
    assert left.join(one, "symbol").count() == 0 < left.count()


@pytest.mark.parametrize("pattern, good", [(DATE_PATTERN, "2021-01-04"), (DECIMAL_PATTERN, "12.5")])
def test_no_line_ending_after_a_field(spark, pattern, good):
    rows = spark.createDataFrame([(good,), (good + "\r",), (good + "\n",)], "x string")
    assert [r.x for r in rows.filter(rows.x.rlike(pattern)).collect()] == [good]


def test_csv_keeps_outer_spaces(spark, tmp_path):
    rows = spark.createDataFrame([("AAAA ", 1.0), ("AAAA", 2.0), (" B", 3.0)], "symbol string, ret double")
    back = read_csv(spark, write_csv(rows, f"{tmp_path}/out"), rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_drawdown_episodes(spark):
    depths = [0.0, -0.1, -0.3, -0.3, 0.0, -0.2, -0.1]
    day = lambda k: dt.date(2020, 1, 1 + k)
    rows = [("A", day(k), d) for k, d in enumerate(depths)] + [("B", day(0), 0.0)]
    got = drawdown_episodes(spark.createDataFrame(rows, "symbol string, date date, drawdown double")).orderBy("start_date").collect()
    assert [tuple(r) for r in got] == [("A", day(1), day(2), day(4), -0.3, 3, 2), ("A", day(5), day(5), None, -0.2, 2, 1)]
