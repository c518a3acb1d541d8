"""Previous-trading-day returns kept current as quote rows stream in.

State is append-only: the distinct ``(ticker, date, adj_close)`` rows seen so
far, one part per micro-batch, and the returns, one part per micro-batch.
For batch ``k`` the new rows are the batch's distinct rows not seen before
(NULL prices matched null-safely, so a row delivered twice counts once).  Each
pair of rows one trading day apart is emitted exactly once, by the batch in
which the later of its two rows arrives: new rows against all rows on the
previous trading day, plus earlier rows against new rows on their previous
trading day.  Late rows therefore add every return they take part in.

Exactly-once: batch ``k`` reads only parts written by earlier batches and
writes its parts as version ``k + 1``; a replayed batch finds them complete
and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eodlake.functions.columns import nan_to_null, safe_ratio_minus_one
from eodlake.operators.joins import MAX_BROADCAST_KEYS
from eodlake.sources import snapshots

QUOTE_ROW_SCHEMA = (
    "ticker string, date date, open float, high float, low float, close float, "
    "adj_close float, volume double, received_at timestamp"
)


def quote_row_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Quote rows (Parquet files in ``landing``) as a stream.

    A micro-batch takes ``files_per_batch`` files.  Without a number it takes all that have landed since the last
    one, so a backlog of many files costs one update of the stored tables, not one per file.
    """
    reader = spark.readStream.schema(QUOTE_ROW_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _pairs(cur: DataFrame, prev: DataFrame, cal: DataFrame) -> DataFrame:
    c = cur.join(F.broadcast(cal.select("date", F.col("prev_trading_day").alias("prev_date"))), "date")
    p = prev.select("ticker", F.col("date").alias("prev_date"), F.col("adj_close").alias("prev_adj_close"))
    return c.join(p, ["ticker", "prev_date"]).select(
        "ticker", "date", safe_ratio_minus_one(F.col("adj_close"), F.col("prev_adj_close")).alias("ret")
    )


class DailyReturnStream:
    """State and micro-batch logic of the return stream under ``root``."""

    def __init__(self, spark: SparkSession, cal: DataFrame, root: str):
        self.spark = spark
        self.cal = cal
        self.root = root

    def _near(self, seen: DataFrame, rows: DataFrame) -> DataFrame:
        """The earlier rows that can meet ``rows``: same ticker, from the trading day before its first date to the day after its last.

        So a few re-sent histories do not bring back the history of every ticker.  The list of tickers is broadcast
        while it is short.
        """
        links = self.cal.select("date", F.col("prev_trading_day").alias("before"))
        # Several days can follow one trading day: a weekend and the Monday after it.
        after = links.groupBy(F.col("before").alias("date")).agg(F.max("date").alias("after"))
        dated = rows.select("ticker", "date").join(F.broadcast(links), "date", "left").join(F.broadcast(after), "date", "left")
        spans = dated.groupBy("ticker").agg(
            F.min(F.least("date", "before")).alias("first"), F.max(F.greatest("date", "after")).alias("last")
        )
        few = spans.count() <= MAX_BROADCAST_KEYS
        return seen.join(F.broadcast(spans) if few else spans, "ticker").where(F.col("date").between(F.col("first"), F.col("last"))).drop("first", "last")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        rows = batch.select("ticker", "date", nan_to_null("adj_close").alias("adj_close")).distinct()
        seen = snapshots.read_versions(self.spark, self.root, "rows", below=version)
        if seen is not None:
            seen = self._near(seen, rows)
            same = (
                (rows["ticker"] == seen["ticker"])
                & (rows["date"] == seen["date"])
                & rows["adj_close"].eqNullSafe(seen["adj_close"])
            )
            rows = rows.join(seen, same, "left_anti")
        # The batch's new rows are stored first and read back by the pairing.
        # A replay sees only versions below its own, so it finds the same new
        # rows, reuses both complete parts and writes nothing twice.
        new = snapshots.write_snapshot(rows, self.root, "rows", version=version)
        out = _pairs(new, new, self.cal)
        if seen is not None:
            out = out.unionByName(_pairs(new, seen, self.cal)).unionByName(_pairs(seen, new, self.cal))
        snapshots.write_snapshot(out, self.root, "returns", version=version)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    def returns(self) -> DataFrame:
        r = snapshots.read_versions(self.spark, self.root, "returns")
        if r is None:
            return self.spark.createDataFrame([], "ticker string, date date, ret double")
        return r
