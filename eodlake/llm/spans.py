"""Character spans of regular expressions in a text column, with Spark functions alone.

Spans count characters (code points) from 0, end exclusive.  Patterns for long texts
use possessive groups, which Java matches without recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUND = "array<struct<start:int,end:int,value:string>>"
LABELLED = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _placed(pieces: Column, at: Column) -> Column:
    """``(end of the last piece, spans)`` of consecutive pieces, the first gap starting at ``at``."""
    start = F.struct(at.cast("int").alias("at"), F.array().cast(FOUND).alias("found"))

    def add(seen: Column, piece: Column) -> Column:
        start = seen["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["found"], F.array(span)).alias("found"))

    return F.aggregate(pieces, start, add)


def matches(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as ``(start, end, value)``, in order.

    Adding a span copies the spans before it, so they are placed in blocks of about the square root
    of their number, and the blocks are joined at the end.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(hits))
    pieces = F.zip_with(hits, gaps, lambda hit, gap: F.struct(hit.alias("value"), F.length(gap).alias("gap")))

    def blocks(pieces: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(pieces))).cast("int")
        begins = F.sequence(F.lit(1), F.size(pieces), size)
        return F.transform(begins, lambda b: _placed(F.slice(pieces, b, size), F.lit(0)))

    # Each block starts where the ones before it end.
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = lambda placed: F.aggregate(
        placed, empty, lambda seen, b: F.struct((seen["at"] + b["at"]).alias("at"), F.concat(seen["starts"], F.array(seen["at"])).alias("starts")), lambda seen: seen["starts"]
    )
    moved = lambda span, by: F.struct((span["start"] + by).alias("start"), (span["end"] + by).alias("end"), span["value"].alias("value"))
    joined = lambda placed: F.flatten(F.zip_with(placed, starts(placed), lambda b, by: F.transform(b["found"], lambda span: moved(span, by))))
    # One-element transforms name the pieces and the blocks, so that they are computed once.
    found = F.get(F.transform(F.array(pieces), lambda p: F.get(F.transform(F.array(blocks(p)), joined), F.lit(0))), F.lit(0))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(FOUND))


def labelled(found: Column, kind: str, rank: int) -> Column:
    """Spans of one kind; ``rank`` orders kinds that start at the same character."""
    return F.transform(
        found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
