"""Month-wise loads and incremental returns against full rebuilds.  All quote lines of these tests are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eodlake.operators.monthly_quotes import QUOTES, MonthlyQuotes
from eodlake.plans import monthly_path as mp
from eodlake.plans.database_path import DatabasePath
from eodlake.sources.monthly import month_parts, read_months, write_months
from eodlake.sources.tables import MarketTables
from tests.oracle import compare

CASES = [(mp.load_quotes_by_month, mp.LOAD_QUOTES_BY_MONTH_SQL), (mp.return_restatements, mp.RETURN_RESTATEMENTS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    compare(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def lines(spark, name, quotes, landed):
    rows = [(name, 1, "ticker,date,open,high,low,close,adj_close,volume", landed)]
    rows += [(name, i + 2, f"{t},{d},1,1,1,1,{p},5", landed) for i, (t, d, p) in enumerate(quotes)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_updates_equal_a_rebuild(spark, sf0001, tmp_path):
    lo, hi = "2019-11-01", "2020-12-31"
    tables = MarketTables(spark, sf0001)
    quotes = MonthlyQuotes(tables.quotes(), str(tmp_path))
    returns = mp.MonthlyReturns(quotes, tables, lo, hi)
    returns.build()
    rng = random.Random(1)
    whole = DatabasePath(spark, sf0001, lo, hi).completeness().orderBy(F.desc("price_count"), "ticker").limit(4).collect()
    tickers = [r.ticker for r in whole]
    changes = [
        # A correction on the last day of a month, late rows, a weekend, a new ticker, an added outlier and its repair.
        [(tickers[0], "2020-04-30", 7.5), (tickers[1], "2020-03-07", 3), ("NEWCO", "2020-01-02", 3)],
        [(tickers[2], f"2020-06-{d:02}", rng.randint(50, 60)) for d in range(1, 28)] + [(tickers[1], "2020-09-15", 100_000)],
        [(tickers[1], "2020-09-15", "null"), (tickers[1], "2020-09-16", "")],
        [("OUTSIDE", "2018-05-02", 4)],
    ]
    for i, change in enumerate(changes):
        before, parts = returns.published(), month_parts(spark, str(tmp_path), mp.DAILY_RETURNS)
        quote_parts = month_parts(spark, str(tmp_path), QUOTES)
        found = returns.update(quotes.load(lines(spark, f"f{i}", change, dt.datetime(2022, 1, 1 + i))))
        rebuilt = DatabasePath(spark, sf0001, lo, hi, quotes=quotes.quotes()).returns()
        assert sorted_rows(returns.published()) == sorted_rows(rebuilt)
        assert sorted_rows(found) == sorted_rows(mp.return_differences(before, rebuilt))
        changed = {r.date.replace(day=1) for r in found.collect()}
        now = month_parts(spark, str(tmp_path), mp.DAILY_RETURNS)
        assert {m for m in now if now[m] != parts.get(m)} == changed
        touched = {dt.date.fromisoformat(d).replace(day=1) for _, d, _ in change}
        now = month_parts(spark, str(tmp_path), QUOTES)
        assert {m for m in now if now[m] != quote_parts.get(m)} == touched
    assert changed == set()


def test_a_stopped_write_changes_nothing(spark, tmp_path):
    rows = spark.sql("SELECT date'2020-01-05' + CAST(id * 20 AS INT) AS date, id FROM range(6)")
    root, january = str(tmp_path), [dt.date(2020, 1, 1)]
    write_months(rows, None, root, "t")
    with pytest.raises(Exception, match="stopped"):
        write_months(rows.withColumn("id", F.when(F.col("id") == 1, F.raise_error(F.lit("stopped"))).otherwise(1).cast("bigint")), january, root, "t")
    assert sorted_rows(read_months(spark, root, "t", rows.schema)) == sorted_rows(rows)
    write_months(rows.limit(0), january, root, "t")
    assert sorted_rows(read_months(spark, root, "t", rows.schema)) == sorted_rows(rows.where("date >= '2020-02-01'"))
    assert read_months(spark, root, "t", rows.schema, january).count() == 0


def test_loading_again_changes_nothing(spark, sf0001, tmp_path):
    first = mp.load_quotes_by_month(spark, sf0001, str(tmp_path))
    after = {r.month: r.n_after for r in first.collect()}
    table = sorted_rows(MonthlyQuotes(spark.read.parquet(f"{sf0001}/eod_quotes.parquet"), str(tmp_path)).quotes())
    again = mp.load_quotes_by_month(spark, sf0001, str(tmp_path)).collect()
    assert {r.month: r.n_before for r in again} == after == {r.month: r.n_after for r in again}
    assert sorted_rows(MonthlyQuotes(spark.read.parquet(f"{sf0001}/eod_quotes.parquet"), str(tmp_path)).quotes()) == table
