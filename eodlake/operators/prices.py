"""Price window, completeness and exclusion operators of the database path.

The database path works on the clean price rows as they are: identical rows
are removed, but two different prices for one symbol and day both stay, and
returns are taken against the previous trading day without filling gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.functions.columns import safe_ratio_minus_one
from eodlake.operators.joins import join_key_list
from eodlake.sources.tables import index_prices, quote_prices

INCOMPLETE_REASON = "More than 1% missing"
OUTLIER_REASON = "Return higher than 100%"


def price_window(quotes: DataFrame, indices: DataFrame, lo, hi) -> DataFrame:
    """Distinct ``(symbol, date, adj_close)`` of index and quote rows in ``[lo, hi]``.

    The date filter is written on the stored column so it reaches both scans;
    only the three needed columns are read.
    """
    q = quote_prices(quotes.where(F.col("date").between(lo, hi)))
    i = index_prices(indices.where(F.col("date").between(lo, hi)))
    return i.unionByName(q).distinct()


def ticker_completeness(quotes: DataFrame, lo, hi, n_days: int, threshold: float = 0.99) -> DataFrame:
    """Rows per quoted ticker in ``[lo, hi]`` over the trading days of the window.

    Every row counts (repeats, NULL prices, weekend dates), so the share can
    exceed 1.  ``count`` combines map-side, so a ticker holding a large share
    of all rows costs one partial count per input split, not a hot task.
    """
    counts = (
        quotes.where(F.col("date").between(lo, hi))
        .groupBy("ticker")
        .agg(F.count("*").alias("price_count"))
    )
    pct = F.try_divide(F.col("price_count").cast("double"), F.lit(float(n_days)))
    return counts.select(
        "ticker",
        "price_count",
        pct.alias("pct_complete"),
        F.coalesce(pct >= threshold, F.lit(False)).alias("passes"),
    )


def incomplete_exclusions(completeness: DataFrame) -> DataFrame:
    """Tickers below the completeness bar, with the fixed reason text."""
    return completeness.where(~F.col("passes")).select(
        "ticker", F.lit(INCOMPLETE_REASON).alias("reason")
    )


def without_symbols(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Rows of ``df`` whose symbol is not in ``excluded`` (exact text).

    ``excluded`` holds the symbols in its first column (``symbol`` or ``ticker``).
    """
    keys = excluded.select(F.col(excluded.columns[0]).alias("symbol"))
    return join_key_list(df, keys, ["symbol"], "left_anti")


def previous_price_pairs(clean: DataFrame, cal: DataFrame) -> DataFrame:
    """Each clean price with the same symbol's prices on the previous trading day.

    The calendar lookup is a broadcast join; the pairing is an equi-join on
    ``(symbol, date)``, which spreads a heavily quoted symbol over its dates.
    Repeated prices on either day give every combination; no previous row, no
    output row.
    """
    cur = clean.join(
        F.broadcast(cal.select("date", F.col("prev_trading_day").alias("prev_date"))), "date"
    )
    prev = clean.select(
        "symbol", F.col("date").alias("prev_date"), F.col("adj_close").alias("prev_adj_close")
    )
    return cur.join(prev, ["symbol", "prev_date"]).select(
        "symbol", "date", "adj_close", "prev_date", "prev_adj_close"
    )


def daily_returns(pairs: DataFrame) -> DataFrame:
    """``adj_close / prev_adj_close - 1`` per pair; NULL on a NULL or zero price."""
    return pairs.select(
        "symbol", "date", safe_ratio_minus_one(F.col("adj_close"), F.col("prev_adj_close")).alias("ret")
    )


def outlier_exclusions(returns: DataFrame, limit: float = 1.0) -> DataFrame:
    """Symbols with any return strictly above ``limit``; losses never count."""
    return (
        returns.where(F.col("ret") > limit)
        .select("symbol")
        .distinct()
        .withColumn("reason", F.lit(OUTLIER_REASON))
    )


def combine_exclusions(first: DataFrame, then: DataFrame) -> DataFrame:
    """Keyed exclusion list: all of ``first``, then rows of ``then`` not yet listed.

    Appending the same rows again is a no-op, so the list stays keyed.
    """
    first = first.select(F.col(first.columns[0]).alias("symbol"), "reason")
    then = then.select(F.col(then.columns[0]).alias("symbol"), "reason")
    return first.unionByName(then.join(first.select("symbol"), "symbol", "left_anti"))


def on_every_day(rows: DataFrame, days: DataFrame, value: str) -> DataFrame:
    """Rows dated on ``days``, plus one all-NULL row for each day without any.

    The big side is never shuffled: it meets the (bounded) day list in a
    broadcast join, and only its distinct dates, aggregated map-side, are
    compared with the day list to find the empty days.
    """
    d = days.select("date")
    hit = rows.join(F.broadcast(d), "date").select("symbol", "date", value)
    seen = rows.select("date").distinct()
    empty = d.join(seen, "date", "left_anti").select(
        F.lit(None).cast("string").alias("symbol"), "date", F.lit(None).cast("double").alias(value)
    )
    return hit.unionByName(empty)
