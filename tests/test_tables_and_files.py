"""Table maintenance steps, CSV round trips, snapshots and views."""

import datetime as dt

from pyspark.sql import functions as F

from eodlake.operators.tables import add_columns, update_from
from eodlake.plans import database_path as dp
from eodlake.sources import snapshots
from eodlake.sources.csv_files import load_typed_csv, read_csv, write_csv
from eodlake.sources.tables import register_views

D = dt.date


def test_update_from_writes_null_and_keeps_unmatched(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, v string")
    s = spark.createDataFrame([(1, None), (2, "B")], "k int, v string")
    out = dict(map(tuple, update_from(t, s, ["k"], "v").collect()))
    assert out == {1: None, 2: "B", 3: "c"}
    assert add_columns(t, {"eom": "smallint"}).schema["eom"].dataType.simpleString() == "smallint"


def test_export_csv_round_trip(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    df = dp.export_daily_prices(spark, sf0001, out=out)
    back = read_csv(spark, out, "symbol string, date date, adj_close double")
    def key(r):
        return (str(r[0]), r[1], -1e300 if r[2] is None else r[2])

    assert sorted(map(tuple, back.collect()), key=key) == sorted(map(tuple, df.collect()), key=key)


def test_typed_csv_fills_missing_column(spark, tmp_path):
    # Made-up index download without a symbol column, ending in an empty row.
    p = tmp_path / "idx.csv"
    p.write_text("date,adj_close\n2020-01-02,3257.85\n2020-01-03,3234.85\n,\n")
    df = load_typed_csv(spark, str(p), "symbol string, date date, adj_close double", fill={"symbol": "MKTTR"})
    rows = sorted(map(tuple, df.collect()))
    assert rows == [("MKTTR", D(2020, 1, 2), 3257.85), ("MKTTR", D(2020, 1, 3), 3234.85)]


def test_snapshot_versions_and_retry(spark, tmp_path):
    root = str(tmp_path / "snap")
    a = spark.range(3)
    snapshots.write_snapshot(a, root, "t")
    snapshots.write_snapshot(spark.range(5), root, "t")
    assert snapshots.read_snapshot(spark, root, "t").count() == 5
    # A retried step with a pinned version reuses the complete version.
    again = snapshots.write_snapshot(spark.range(100), root, "t", version=2)
    assert again.count() == 5
    assert snapshots.list_versions(spark, root, "t") == [1, 2]


def test_views_allow_sql(spark, sf0001):
    register_views(spark, sf0001)
    n = spark.sql("SELECT count(*) AS n FROM eod_indices WHERE symbol = 'MKTTR'").first()["n"]
    assert n == spark.read.parquet(f"{sf0001}/eod_indices.parquet").where(F.col("symbol") == "MKTTR").count()


def test_refresh_drops_listed_symbols(spark, sf0001):
    listed = spark.createDataFrame([("MKTTR", "manual")], "symbol string, reason string")
    r = dp.refresh_after_exclusions(spark, sf0001, excluded=listed)
    assert r.where(F.col("symbol") == "MKTTR").count() == 0
    full = dp.refresh_after_exclusions(spark, sf0001, excluded=listed.limit(0))
    assert full.where(F.col("symbol") == "MKTTR").count() > 0
    assert r.count() == full.where(F.col("symbol") != "MKTTR").count()


def test_command_line_runner(spark, sf0001, tmp_path):
    import pytest

    from eodlake.__main__ import find_job, main

    out = main(["capm", sf0001, str(tmp_path / "capm")], spark=spark)
    assert spark.read.parquet(out).columns[:3] == ["symbol", "n", "alpha"]
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_command_line_lookup_only_finds_jobs():
    import pytest

    from eodlake.__main__ import find_job

    assert find_job("portfolio_backtests").__name__ == "portfolio_backtests"
    for helper in ("annualized_table", "DatabasePath", "annualized_sql"):
        with pytest.raises(SystemExit):
            find_job(helper)
