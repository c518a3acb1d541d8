"""Holding periods, valuation prices, file types, wide files and universe estimates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eodlake.operators.valuation import last_known_prices
from eodlake.plans import analytics, data_quality, database_path, quote_loading
from eodlake.sources.file_types import infer_types, split_lines
from eodlake.sources.wide_csv import read_wide_csv, write_wide_csv
from tests.oracle import compare, duckdb_rows

CASES = [
    (analytics.holding_period_returns, analytics.HOLDING_PERIODS_SQL, "sf0.001"),
    (database_path.month_end_valuation_prices, database_path.MONTH_END_VALUATION_SQL, "sf0.01"),
    (database_path.export_wide_price_files, database_path.EXPORT_WIDE_PRICES_SQL, "sf0.001"),
    (quote_loading.infer_file_types, quote_loading.INFER_FILE_TYPES_SQL, "sf0.01"),
]


@pytest.mark.parametrize("odd", [False, True])
@pytest.mark.parametrize("job,sql,folder", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, job, sql, folder, odd):
    base = f"{data_root}/{'odd' if odd else folder}"
    compare(job(spark, base), base, sql, rel=1e-7)


def test_wide_files_come_back_as_written(spark, tmp_path):
    names = ["a,b", 'q"u"o', " x ", "", "é", '""', "Z", "plain"]
    days = [dt.date(2020, 1, d) for d in (3, 1, 2)]
    rows = [(n, d, None if i == 3 else (i + 1) / 7 * d.day) for i, n in enumerate(names) for d in days if (i + d.day) % 3]
    cells = spark.createDataFrame(rows, "symbol string, date date, v double")
    given = {(s, d): v for s, d, v in rows}
    for width in (2, 4, 100):
        path = f"{tmp_path}/{width}"
        write_wide_csv(cells, "v", path, f"{path}_names", width)
        back = read_wide_csv(spark, path, "v").collect()
        assert {(r.symbol, r.date): r.v for r in back} == {(n, d): given.get((n, d)) for n in names for d in days}
        assert {r.symbol: (r.file_no, r.column_no) for r in back} == {n: (1 + i // (width - 1), 2 + i % (width - 1)) for i, n in enumerate(sorted(names))}
        lines = [r.value for r in spark.read.text(f"{path}/file_no=1").collect()]
        assert lines[0].startswith('date,"') and [x[:10] for x in lines[1:]] == ["2020-01-01", "2020-01-02", "2020-01-03"]


def test_prices_before_and_after_the_calendar(spark):
    cal = spark.sql("SELECT date'2020-01-01' + CAST(id AS INT) AS date FROM range(91)").withColumn("eom", F.col("date").isin(dt.date(2020, 1, 31), dt.date(2020, 2, 28), dt.date(2020, 3, 31)).cast("int"))
    rows = [("a", "2019-05-05", 1.0), ("b", "2020-02-29", 2.0), ("b", "2020-05-01", 3.0), ("c", "2020-05-01", 4.0)]
    prices = spark.createDataFrame(rows, "symbol string, date string, adj_close double").withColumn("date", F.col("date").cast("date"))
    found = sorted((r.symbol, str(r.month_end), r.adj_close, r.age_days) for r in last_known_prices(prices, cal).collect())
    assert found == [("a", "2020-01-31", 1.0, 271), ("a", "2020-02-28", 1.0, 299), ("a", "2020-03-31", 1.0, 331), ("b", "2020-03-31", 2.0, 31)]


def test_types_of_hand_written_files(spark):
    # Made-up files with every type, and values that force wider ones.
    files = {
        "a": "N, Big Num ,Day,Mix,None\r|1,9223372036854775807,2020-02-29,5,\n|-2,9223372036854775808,null,2020-01-01,null|too,few|| 3 ,1,2020-01-01,x,",
        "b": "n,day|1.5,2021-02-29|1.,",
        "c": "n",
    }
    rows = [(f, i + 1, line) for f, text in files.items() for i, line in enumerate(text.split("|"))]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    found = {(r.file_name, r.position): tuple(r)[2:] for r in infer_types(split_lines(lines)).collect()}
    assert found[("a", 1)] == ("n", "bigint", 2, "string") and found[("a", 2)] == ("big_num", "double", 3, "double")
    assert found[("a", 3)] == ("day", "date", 2, "string") and found[("a", 4)] == ("mix", "string", 3, "string")
    assert found[("b", 1)] == ("n", "string", 3, "string") and found[("b", 2)] == ("day", "string", 2, "string") and found[("c", 1)] == ("n", None, None, "string")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_universe_estimates(spark, data_root, folder):
    sql = """
    WITH q AS (SELECT ticker, date, date_trunc('month', date) AS m FROM eod_quotes), months AS (SELECT DISTINCT m FROM q)
    SELECT CAST(a.m AS DATE) AS first_month, CAST(z.m AS DATE) AS last_month, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, count(DISTINCT date) AS n_dates
    FROM months a JOIN months z ON a.m <= z.m JOIN q ON q.m BETWEEN a.m AND z.m GROUP BY 1, 2"""
    columns = ["first_month", "last_month", "n_rows", "n_tickers", "n_dates"]
    found = data_quality.universe_by_period(spark, f"{data_root}/{folder}")
    assert found.columns == columns
    exact = {(str(r[0])[:10], str(r[1])[:10]): r[2:] for r in duckdb_rows(f"{data_root}/{folder}", sql, columns)}
    rows = found.collect()
    assert len(rows) == len(exact)
    for r in rows:
        n_rows, n_tickers, n_dates = exact[str(r.first_month), str(r.last_month)]
        assert (r.n_rows, r.n_dates) == (n_rows, n_dates) and abs(r.n_tickers - n_tickers) <= max(1, 0.05 * n_tickers)
