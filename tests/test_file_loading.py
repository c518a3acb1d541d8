"""Calendar and index files, written by hand for these tests."""

import datetime as dt

import pytest

from eodlake.plans.file_loading import INDEX_TABLE, fill_trading_days, load_index_files, update_calendar
from eodlake.sources import snapshots

NARROW = "Date,Open,High,Low,Close,Adj Close\n"
WIDE = "Date,Open,High,Low,Close,Adj Close,Volume\n"


def put(folder, symbol, text):
    (folder / f"symbol={symbol}").mkdir(parents=True)
    (folder / f"symbol={symbol}" / "history.csv").write_text(text)
    return folder


def rows(df):
    return sorted(tuple(r) for r in df.select("symbol", "date", "open", "adj_close", "volume").collect())


def test_index_files(spark, tmp_path):
    root, first = str(tmp_path / "tables"), put(tmp_path / "a", "007", NARROW + "2020-01-03,1.5,2,1,2,2.25\r\n\n2020-01-02,null,2,1,2,2\n")
    put(first, "B x", WIDE + "2020-01-02,1,2,1,2,2,1e3")
    expected = [("007", dt.date(2020, 1, 2), None, 2.0, None), ("007", dt.date(2020, 1, 3), 1.5, 2.25, None), ("B x", dt.date(2020, 1, 2), 1.0, 2.0, 1000.0)]
    assert rows(load_index_files(spark, str(first), root)) == expected
    assert rows(load_index_files(spark, str(first), root)) == expected
    revised = put(tmp_path / "b", "007", WIDE + "2020-01-03,9,9,9,9,9,9\n")
    expected[1] = ("007", dt.date(2020, 1, 3), 9.0, 9.0, 9.0)
    assert rows(load_index_files(spark, str(revised), root)) == expected
    faults = ["2020-01-02,1,2,x,2,2,3\n", "2020-01-02,1,2,3\n", "null,1,2,3,2,2,3\n", "2020-13-02,1,2,3,2,2,3\n", "2020-01-02,1,1,1,1,1,1\n" * 2]
    for k, fault in enumerate(faults):
        with pytest.raises(Exception, match="is no|fields differ|repeated key"):
            load_index_files(spark, str(put(tmp_path / f"bad{k}", "007", WIDE + fault)), root)
    assert rows(snapshots.read_snapshot(spark, root, INDEX_TABLE)) == expected


def test_calendar_file(spark, tmp_path):
    path = tmp_path / "calendar.csv"
    path.write_text("date,y,m,d,dow,trading\n2021-01-31,2021,1,31,Sun,0\n2021-01-30,2021,1,30,Sat,0\n2021-02-01,2021,2,1,Mon,1\n")
    table = update_calendar(spark, str(path), dt.date(2021, 1, 29), str(tmp_path / "tables"))
    got = sorted((r.date.day, r.dow, r.trading, r.eom, r.prev_trading_day) for r in table.collect())
    friday = dt.date(2021, 1, 29)
    assert got == [(1, "Mon", 1, 1, friday), (29, "Fri", 1, 1, None), (30, "Sat", 0, 0, friday), (31, "Sun", 0, 0, friday)]
    assert sorted(fill_trading_days(table).collect()) == sorted(table.collect())
