"""The quote table stored by month, kept up to date as vendor lines land."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.operators.quotes import QUOTE_COLUMNS, apply_winners, latest_per_key, merge_winners
from eodlake.sources import snapshots
from eodlake.sources.monthly import month_parts, read_months, write_months
from eodlake.sources.quote_lines import classify_lines, quarantined, valid_quotes

QUOTES = "quotes"
WINNERS = "winners"


def months_of(rows: DataFrame, by: str = "date") -> list[dt.date]:
    """First days of the months that have rows; their number is bounded by the calendar."""
    return [r[0] for r in rows.select(F.trunc(by, "month")).distinct().collect()]


class MonthlyQuotes:
    """Quotes under ``root``; the table starts as ``given``.

    The latest line of each ticker and day is kept beside the quotes, so a file that lands late competes
    by its own landing time.  Loading lines again, or again after a stop, gives the same table.
    """

    def __init__(self, given: DataFrame, root: str):
        self.spark, self.root = given.sparkSession, root
        given = given.select(*QUOTE_COLUMNS)
        self.schema = given.schema
        if not month_parts(self.spark, root, QUOTES):
            write_months(given, None, root, QUOTES)

    def quotes(self, months: list[dt.date] | None = None) -> DataFrame:
        return read_months(self.spark, self.root, QUOTES, self.schema, months)

    def load(self, lines: DataFrame, version: int | None = None) -> DataFrame:
        """Put the latest valid line of each ticker and day in place of its quotes, and set invalid lines aside.

        Only months that a valid line touches are read and written.  ``version`` numbers the load, so that a
        repeated one is recognised.  Returns the lines of this load that are the latest of their key.
        """
        classified = classify_lines(lines)
        snapshots.write_snapshot(quarantined(classified), self.root, "quarantine", version=version)
        loaded = snapshots.write_snapshot(latest_per_key(valid_quotes(classified)), self.root, "loaded", version=version)
        touched = months_of(loaded)
        if touched:
            earlier = read_months(self.spark, self.root, WINNERS, loaded.schema, touched)
            write_months(merge_winners(earlier.unionByName(loaded)), touched, self.root, WINNERS)
            winners = read_months(self.spark, self.root, WINNERS, loaded.schema, touched)
            write_months(apply_winners(self.quotes(touched), winners), touched, self.root, QUOTES)
        return loaded
