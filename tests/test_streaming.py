"""Streams: restart from the checkpoint and replayed micro-batches change nothing."""

import datetime as dt

from eodlake.operators.calendar import trading_calendar
from eodlake.operators.quotes import apply_winners, latest_per_key
from eodlake.sources.quote_lines import classify_lines, valid_quotes
from eodlake.streaming.quote_stream import LINE_SCHEMA, QuoteFileIngest, quote_line_stream
from eodlake.streaming.return_stream import QUOTE_ROW_SCHEMA, DailyReturnStream, quote_row_stream
from tests.oracle import assert_same_rows

TS = dt.datetime


def _lines(spark):
    # Made-up vendor files: a header, valid rows, a bad number, a re-sent file
    # and a file for an earlier day that lands last.
    rows = [
        ("20211018/q.csv", 1, "ticker,date,open,high,low,close,adj_close,volume", TS(2021, 10, 19, 1)),
        ("20211018/q.csv", 2, "AAAA,2021-10-18,1,1,1,1,10.0,100", TS(2021, 10, 19, 1)),
        ("20211018/q.csv", 3, "BBBB,2021-10-18,1,1,1,1,1O.0,100", TS(2021, 10, 19, 1)),
        ("20211019/q.csv", 1, "ticker,date,open,high,low,close,adj_close,volume\r", TS(2021, 10, 20, 1)),
        ("20211019/q.csv", 2, "AAAA,2021-10-19,null,,,1,11.0,100\r", TS(2021, 10, 20, 1)),
        ("20211019/q.csv", 3, "", TS(2021, 10, 20, 1)),
        ("20211019/q_r1.csv", 1, "ticker,date,open,high,low,close,adj_close,volume", TS(2021, 10, 21, 1)),
        ("20211019/q_r1.csv", 2, "AAAA,2021-10-19,1,1,1,1,11.5,100", TS(2021, 10, 21, 1)),
        ("20211018/late.csv", 1, "ticker,date,open,high,low,close,adj_close,volume", TS(2021, 10, 18, 23)),
        ("20211018/late.csv", 2, "AAAA,2021-10-18,1,1,1,1,9.0,100", TS(2021, 10, 18, 23)),
        ("20211018/late.csv", 3, "CCCC,18/10/2021,1,1,1,1,9.0,100", TS(2021, 10, 18, 23)),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def _quotes(spark):
    rows = [
        ("AAAA", dt.date(2021, 10, 18), 1.0, 1.0, 1.0, 1.0, 8.0, 5.0, TS(2021, 10, 18, 22)),
        ("AAAA", dt.date(2021, 10, 18), 1.0, 1.0, 1.0, 1.0, 8.0, 5.0, TS(2021, 10, 18, 22)),
        ("DDDD", dt.date(2021, 10, 18), 1.0, 1.0, 1.0, 1.0, 3.0, 5.0, TS(2021, 10, 18, 22)),
    ]
    return spark.createDataFrame(rows, QUOTE_ROW_SCHEMA)


def _land(df, folder, groups):
    for i, g in enumerate(groups):
        df.where(df.file_name.isin(g)).coalesce(1).write.parquet(f"{folder}/batch-{i:04d}")


def test_quote_stream_restart_equals_batch(spark, tmp_path):
    lines, quotes = _lines(spark), _quotes(spark)
    landing, state, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    ingest = QuoteFileIngest(quotes, state)
    _land(lines, landing, [["20211018/q.csv"], ["20211019/q.csv"]])
    ingest.start(quote_line_stream(spark, f"{landing}/*"), ckpt).awaitTermination()
    # The table is current between the batches.
    assert {r.adj_close for r in ingest.quote_table().collect()} == {10.0, 11.0, 3.0}
    _land(lines, landing + "2", [["20211019/q_r1.csv"], ["20211018/late.csv"]])
    import os

    for name in sorted(os.listdir(landing + "2")):
        os.rename(f"{landing}2/{name}", f"{landing}/z-{name}")
    QuoteFileIngest(quotes, state).start(quote_line_stream(spark, f"{landing}/*"), ckpt).awaitTermination()
    # Replaying the last micro-batch changes nothing.
    batch = spark.read.parquet(f"{landing}/z-batch-0001")
    ingest.process_batch(batch, 3)
    got = ingest.quote_table()
    expected = apply_winners(quotes, latest_per_key(valid_quotes(classify_lines(lines))))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    by_key = {(r["ticker"], r["date"]): r["adj_close"] for r in got.collect()}
    assert by_key[("AAAA", dt.date(2021, 10, 18))] == 10.0
    assert by_key[("AAAA", dt.date(2021, 10, 19))] == 11.5
    assert sorted(r["reason"] for r in ingest.quarantine().collect()) == ["date", "number"]


def test_return_stream_late_and_repeated_rows(spark, tmp_path):
    hol = spark.createDataFrame([], "holiday_date date, name string, closure string")
    cal = trading_calendar(hol, "2021-01-01", "2021-12-31")
    d = dt.date
    rows = [
        ("A", d(2021, 3, 1), 10.0), ("A", d(2021, 3, 2), 11.0), ("A", d(2021, 3, 3), None),
        ("A", d(2021, 3, 5), 12.0), ("A", d(2021, 3, 8), 12.0), ("B", d(2021, 3, 2), 0.0),
        ("B", d(2021, 3, 3), 5.0), ("A", d(2021, 3, 6), 7.0),
    ]

    def quote(t, day, px, at):
        return (t, day, 1.0, 1.0, 1.0, 1.0, px, 1.0, at)

    batches = [
        [quote(*rows[0], TS(2021, 3, 9)), quote(*rows[3], TS(2021, 3, 9))],
        [quote(*rows[1], TS(2021, 3, 10)), quote(*rows[0], TS(2021, 3, 10)), quote(*rows[5], TS(2021, 3, 10))],
        [quote(*rows[2], TS(2021, 3, 11)), quote(*rows[4], TS(2021, 3, 11)), quote(*rows[6], TS(2021, 3, 11)),
         quote(*rows[7], TS(2021, 3, 11))],
    ]
    landing, state, ckpt = str(tmp_path / "landing"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    for i, b in enumerate(batches[:2]):
        spark.createDataFrame(b, QUOTE_ROW_SCHEMA).coalesce(1).write.parquet(f"{landing}/batch-{i:04d}")
    job = DailyReturnStream(spark, cal, state)
    job.start(quote_row_stream(spark, f"{landing}/*"), ckpt).awaitTermination()
    spark.createDataFrame(batches[2], QUOTE_ROW_SCHEMA).coalesce(1).write.parquet(f"{landing}/batch-0002")
    DailyReturnStream(spark, cal, state).start(quote_row_stream(spark, f"{landing}/*"), ckpt).awaitTermination()
    job.process_batch(spark.createDataFrame(batches[1], QUOTE_ROW_SCHEMA), 1)
    got = sorted((r["ticker"], r["date"], None if r["ret"] is None else round(r["ret"], 12)) for r in job.returns().collect())
    expected = sorted([
        ("A", d(2021, 3, 2), round(11.0 / 10.0 - 1, 12)),
        ("A", d(2021, 3, 3), None),
        ("A", d(2021, 3, 8), round(12.0 / 12.0 - 1, 12)),
        # A Saturday row pairs with the previous trading day as well.
        ("A", d(2021, 3, 6), round(7.0 / 12.0 - 1, 12)),
        ("B", d(2021, 3, 3), None),
    ])
    assert got == expected


def test_all_landed_files_can_make_one_micro_batch(spark, tmp_path):
    rows = [("A", dt.date(2021, 3, day), 1.0, 1.0, 1.0, 1.0, float(day), 1.0, TS(2021, 3, 9)) for day in (1, 2, 3, 4)]
    spark.createDataFrame(rows, QUOTE_ROW_SCHEMA).repartition(4).write.parquet(f"{tmp_path}/landing/batch-0000")
    for name, stream in [("rows", quote_row_stream), ("lines", quote_line_stream)]:
        batches = []
        w = stream(spark, f"{tmp_path}/landing/*", None).writeStream.foreachBatch(lambda df, k: batches.append(k))
        w.option("checkpointLocation", f"{tmp_path}/{name}").trigger(availableNow=True).start().awaitTermination()
        assert batches == [0]


def test_return_stream_reads_back_only_what_new_rows_can_meet(spark, tmp_path):
    cal = trading_calendar(spark.createDataFrame([], "holiday_date date, name string, closure string"), "2021-01-01", "2021-12-31")
    d = dt.date
    seen = spark.createDataFrame(
        [(t, day, 1.0) for t in "ABC" for day in (d(2021, 3, 3), d(2021, 3, 4), d(2021, 3, 5), d(2021, 3, 8), d(2021, 3, 9))],
        "ticker string, date date, adj_close double",
    )
    # A has one new Friday, B a whole history and C nothing.
    new = spark.createDataFrame([("A", d(2021, 3, 5), 2.0), ("B", d(2021, 3, 1), 2.0), ("B", d(2021, 3, 9), 2.0)], seen.schema)
    near = DailyReturnStream(spark, cal, str(tmp_path))._near(seen, new)
    assert near.columns == seen.columns
    days = sorted((r.ticker, r.date.day) for r in near.collect())
    assert days == [("A", 4), ("A", 5), ("A", 8)] + [("B", k) for k in (3, 4, 5, 8, 9)]
