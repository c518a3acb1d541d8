"""Upsert of vendor quotes into the quote table.

For each ``(ticker, date)`` the valid line with the latest landing time wins
(ties: greatest file name, then line number).  The winner is picked by a
``max`` over a struct, an aggregate that combines map-side, so repeated and
re-sent lines never pile up in one task.  The winners replace every quote
row of their key.  Picking the latest line is order-free and idempotent, so
lines may arrive in any order and be applied more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.operators.joins import join_key_list
from eodlake.sources.quote_lines import FIELDS

QUOTE_COLUMNS = FIELDS + ["received_at"]


def latest_per_key(valid: DataFrame) -> DataFrame:
    """One row per ``(ticker, date)``: the valid line that landed last."""
    payload = [c for c in FIELDS if c not in ("ticker", "date")]
    best = valid.groupBy("ticker", "date").agg(
        F.max(F.struct("landed_at", "file_name", "line_no", *payload)).alias("_w")
    )
    return best.select(
        "ticker",
        "date",
        *[F.col(f"_w.{c}").alias(c) for c in payload],
        F.col("_w.landed_at").alias("received_at"),
        F.col("_w.file_name").alias("file_name"),
        F.col("_w.line_no").alias("line_no"),
    )


def merge_winners(parts: DataFrame) -> DataFrame:
    """One row per key from several winner sets: the line that landed last."""
    payload = ["open", "high", "low", "close", "adj_close", "volume"]
    best = parts.groupBy("ticker", "date").agg(
        F.max(F.struct(F.col("received_at").alias("landed_at"), "file_name", "line_no", *payload)).alias("_w")
    )
    return best.select(
        "ticker",
        "date",
        *[F.col(f"_w.{c}").alias(c) for c in payload],
        F.col("_w.landed_at").alias("received_at"),
        F.col("_w.file_name").alias("file_name"),
        F.col("_w.line_no").alias("line_no"),
    )


def apply_winners(quotes: DataFrame, winners: DataFrame) -> DataFrame:
    """The quote table with every row of a winning key replaced by the winner.

    Rows of other keys, repeats included, stay as they are.  ``winners``
    should be a stored table: its keys are counted and broadcast when few,
    otherwise both sides shuffle on ``(ticker, date)``.
    """
    kept = join_key_list(quotes, winners, ["ticker", "date"], "left_anti").select(*QUOTE_COLUMNS)
    return kept.unionByName(winners.select(*QUOTE_COLUMNS))
