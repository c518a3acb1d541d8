"""Vendor quote-file lines as a stream, validated, quarantined and upserted.

Each micro-batch is classified exactly like the batch load.  Its invalid lines are written as the
batch's quarantine part, and its valid lines replace the quotes of their tickers and days in the
quote table, which is stored by month.  So the merged table is current after every micro-batch, and a
micro-batch reads and writes only the months its lines touch.

Exactly-once: Spark's checkpoint replays an unfinished micro-batch with the same lines and the same
batch id after a restart.  Parts of batch ``k`` are snapshot versions numbered ``k + 1``, which are reused
if complete, and merging the same lines again gives the same table.  The latest line wins by landing
time, then file name, then line number, so the order in which files arrive does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eodlake.operators.monthly_quotes import MonthlyQuotes
from eodlake.sources import snapshots

LINE_SCHEMA = "file_name string, line_no int, line string, landed_at timestamp"


def quote_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Landed quote-file lines (Parquet files in ``landing``) as a stream.

    A micro-batch takes ``files_per_batch`` files.  Without a number it takes all that have landed since the last
    one, so a backlog of many files costs one update of the stored tables, not one per file.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


class QuoteFileIngest:
    """State and micro-batch logic of the quote-file stream under ``root``; the quote table starts as ``quotes``."""

    def __init__(self, quotes: DataFrame, root: str):
        self.stored = MonthlyQuotes(quotes, root)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.stored.load(batch, version=batch_id + 1)

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        w = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    def quarantine(self) -> DataFrame | None:
        return snapshots.read_versions(self.stored.spark, self.stored.root, "quarantine")

    def quote_table(self) -> DataFrame:
        """The merged quote table after the last finished micro-batch."""
        return self.stored.quotes()
