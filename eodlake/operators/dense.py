"""The analysis path: screened symbols aligned to a dense grid of session days.

Shape of the computation, for keys ``k`` (the symbol, or a portfolio window
and a symbol):

1. ``price_cells``: one cell per ``(k, date)`` holding the mean of its
   distinct prices (NULL if any is NULL) and the number of distinct rows.
   Identical rows are removed after a shuffle on ``k`` and the date, so a
   symbol that holds a large share of all (mostly repeated) rows is spread
   over its dates; the distinct rows then shuffle on ``k``, and a series has
   at most one row per calendar day and price version.
2. ``dense_series``: on that partitioning.  A window sum screens completeness;
   the observed prices ("anchors") are ordered by session-day number; each
   anchor then generates its own cell and the run of empty cells up to the
   next anchor: carried forward if the run is at most ``max_gap`` cells long,
   left NULL otherwise.  Returns are computed in the same generator, because
   inside a run they are 0 (or NULL), and at an anchor they only need the
   previous anchor's price and distance.

The grid is therefore produced after the last shuffle, in the final stage,
and never joined or shuffled itself; there is no cross join of symbols with
days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.columns import safe_ratio_minus_one
from eodlake.operators.tasks import spread


def price_cells(prices: DataFrame, keys: list[str], n_rows: int | None = None) -> DataFrame:
    """Per ``(keys, date)``: mean distinct price and distinct row count.

    ``price`` is NULL if any of the cell's prices is NULL; ``n_rows`` counts
    distinct prices, NULL included.  Identical rows are removed first, in
    partitions by key and date, which spread a heavily re-sent symbol over its
    dates.  Rows are dealt out before any are compared: the part of a file that
    one task reads can hold many millions of rows, too many to remember.  The
    distinct rows are then partitioned by ``keys`` alone: a series has at most
    one row per day and price version, and the per-day mean and every later
    per-series window run on that one partitioning without another shuffle.
    The numbers of tasks follow ``n_rows``, the most rows that ``prices`` can have.
    """
    dated = spread(prices.select(*keys, "date", "adj_close"), [*keys, "date"], n_rows)
    rows = spread(dated.distinct(), keys, n_rows)
    has_null = F.max(F.col("adj_close").isNull().cast("int"))
    return rows.groupBy(*keys, "date").agg(
        F.when(has_null == 0, F.avg("adj_close")).alias("price"),
        F.count("*").alias("n_rows"),
    )


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def dense_series(
    cells: DataFrame,
    days: DataFrame,
    keys: list[str],
    lo_idx,
    hi_idx,
    n_days,
    ret_from,
    min_complete: float = 0.99,
    max_gap: int = 3,
    max_return: float | None = None,
) -> DataFrame:
    """Dense, gap-filled series with returns, for the complete keys.

    ``days`` is ``(date, idx)`` of the session days (broadcast; bounded by
    the calendar).  ``lo_idx``/``hi_idx`` bound the grid, ``n_days`` is the
    completeness denominator and ``ret_from`` the first session number that
    gets a return row; each is a literal or a column of ``cells`` that is
    constant per key.  ``max_return`` drops keys with a return above it.

    Columns: ``keys, date, idx, raw, price, filled, ret, has_ret``: ``raw``
    is the cell before filling, ``price`` after, ``has_ret`` marks the cells
    that belong to the return grid.

    Every row generated comes from an observed price (an anchor) or, for a
    complete key without any, from one representative row (its first date)
    that generates the key's all-NULL series; both kinds share one pass.
    """
    part = Window.partitionBy(*keys)
    cells = cells.select(
        *keys,
        "date",
        "price",
        "n_rows",
        _lit(lo_idx).alias("lo_idx"),
        _lit(hi_idx).alias("hi_idx"),
        _lit(n_days).alias("n_days"),
        _lit(ret_from).alias("ret_from"),
    ).join(F.broadcast(days), "date", "left")
    is_anchor = F.col("price").isNotNull() & F.col("idx").isNotNull()
    share = F.try_divide(F.sum("n_rows").over(part).cast("double"), F.col("n_days").cast("double"))
    kept = cells.select(
        "*",
        share.alias("_share"),
        F.max(is_anchor.cast("int")).over(part).alias("_has"),
        F.min("date").over(part).alias("_first"),
    ).where(F.col("_share") >= min_complete)
    rows = kept.where(is_anchor | ((F.col("_has") == 0) & (F.col("date") == F.col("_first"))))

    ordered = Window.partitionBy(*keys).orderBy("idx")
    a = rows.select(
        *keys,
        "idx",
        "price",
        "lo_idx",
        "hi_idx",
        "ret_from",
        is_anchor.alias("_anchor"),
        F.lag("idx").over(ordered).alias("prev_idx"),
        F.lag("price").over(ordered).alias("prev_price"),
        F.lead("idx").over(ordered).alias("next_idx"),
    )
    a = a.select(
        "*",
        F.coalesce(F.col("next_idx") - 1, F.col("hi_idx")).alias("run_end"),
        F.when(
            F.col("prev_idx").isNotNull() & ((F.col("idx") - F.col("prev_idx") - 1) <= max_gap),
            safe_ratio_minus_one(F.col("price"), F.col("prev_price")),
        ).alias("ret0"),
    )
    if max_return is not None:
        mx = F.max("ret0").over(part)
        a = a.withColumn("_mx", mx).where(F.col("_mx").isNull() | (F.col("_mx") <= max_return))

    anchor = F.col("_anchor")
    first = F.when(~anchor | F.col("prev_idx").isNull(), F.col("lo_idx")).otherwise(F.col("idx"))
    last = F.when(anchor, F.col("run_end")).otherwise(F.col("hi_idx"))
    g = a.select(
        *keys,
        "idx",
        "price",
        "ret0",
        "ret_from",
        "_anchor",
        ((F.col("run_end") - F.col("idx")) <= max_gap).alias("fill"),
        F.explode(F.sequence(first, last)).alias("cell"),
    )
    cell = F.col("cell")
    own = anchor & (cell == F.col("idx"))
    carried = anchor & (cell > F.col("idx")) & F.col("fill")
    grid = g.select(
        *keys,
        cell.alias("idx"),
        F.when(own, F.col("price")).alias("raw"),
        F.when(own | carried, F.col("price")).alias("price"),
        carried.alias("filled"),
        F.when(own, F.col("ret0"))
        .when(carried, safe_ratio_minus_one(F.col("price"), F.col("price")))
        .alias("ret"),
        (cell >= F.col("ret_from")).alias("has_ret"),
    )
    return grid.join(F.broadcast(days), "idx").select(
        *keys, "date", "idx", "raw", "price", "filled", "ret", "has_ret"
    )
