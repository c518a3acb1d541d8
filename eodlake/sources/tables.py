"""Readers for the market tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
The readers only select columns; Catalyst prunes the rest and pushes date
filters written by callers down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.functions.columns import nan_to_null

QUOTES = "eod_quotes"
INDICES = "eod_indices"
HOLIDAYS = "market_holidays"
QUOTE_LINES = "quote_file_lines"
SPECS = "portfolio_specs"
MEMBERS = "portfolio_members"
REVISIONS = "portfolio_revisions"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def quote_prices(quotes: DataFrame) -> DataFrame:
    """``(symbol, date, adj_close)`` of stock quotes, ticker as symbol, NaN as NULL."""
    return quotes.select(
        F.col("ticker").alias("symbol"), "date", nan_to_null("adj_close").alias("adj_close")
    )


def index_prices(indices: DataFrame) -> DataFrame:
    """``(symbol, date, adj_close)`` of index levels, NaN as NULL."""
    return indices.select("symbol", "date", nan_to_null("adj_close").alias("adj_close"))


class MarketTables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def quotes(self) -> DataFrame:
        return read_table(self.spark, self.base, QUOTES)

    def indices(self) -> DataFrame:
        return read_table(self.spark, self.base, INDICES)

    def holidays(self) -> DataFrame:
        return read_table(self.spark, self.base, HOLIDAYS)

    def quote_lines(self) -> DataFrame:
        return read_table(self.spark, self.base, QUOTE_LINES)

    def specs(self) -> DataFrame:
        return read_table(self.spark, self.base, SPECS)

    def members(self) -> DataFrame:
        return read_table(self.spark, self.base, MEMBERS)

    def revisions(self) -> DataFrame:
        return read_table(self.spark, self.base, REVISIONS)


def register_views(spark: SparkSession, base: str, names: tuple[str, ...] = (QUOTES, INDICES, HOLIDAYS, QUOTE_LINES, SPECS, MEMBERS)) -> None:
    """Register each table of a folder as a temporary view named after it, for SQL."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
