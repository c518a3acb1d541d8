"""Stretches of text that repeat with a fixed period, counted in words.

A *run* is a longest possible stretch in which words ``period`` places apart are the
same.  They are found with a dictionary of basic factors: for each power of two every
stretch of that many words gets a number, equal stretches the same one.  Occurrences of
one stretch that overlap by half or more stand at even distances and form a progression.
The distances between the members of nearby progressions are the possible periods; each
is extended to both sides by comparing stretch numbers, from long ones to short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.textarrays import BASE, INVERSE, NOT_SPACE, lists, mix, powers, text_blocks, word_starts

LEAST_WORDS = 12
# More than half a stretch lies between two progressions, so no more than three fit into twice its length.
NEARBY = 3


def _word_hashes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hash of each word exactly as written."""
    if len(start) == 0:
        return np.zeros(0, np.uint64)
    value = (data.astype(np.uint64) + np.uint64(1)) * NOT_SPACE[data] * powers(BASE, len(data))
    return mix(np.add.reduceat(value, start) * powers(INVERSE, len(data))[start])


def _numbered(keys: np.ndarray) -> np.ndarray:
    """A number for each distinct key, -1 for keys that occur once."""
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(count[number] > 1, number, -1)


def basic_factors(word: np.ndarray) -> list[np.ndarray]:
    """The number of the stretch of ``2**k`` words at each place, for every ``k`` with repeated stretches."""
    levels = []
    factor = _numbered(word)
    while (factor >= 0).any():
        levels.append(factor)
        size = 1 << (len(levels) - 1)
        at = np.flatnonzero((factor[:-size] >= 0) & (factor[size:] >= 0))
        longer = np.full(len(word), -1)
        longer[at] = _numbered(factor[at] * len(word) + factor[at + size])
        factor = longer
    return levels


def _proposals(factor: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of places with the same stretch of ``size`` words, one possible period (``size`` to ``2 * size``) apart."""
    place = np.flatnonzero(factor >= 0)
    place = place[np.argsort(factor[place], kind="stable")]
    name = factor[place]
    new = np.ones(len(place), bool)
    new[1:] = (name[1:] != name[:-1]) | (2 * (place[1:] - place[:-1]) > size)
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(place)) - 1
    progression = np.cumsum(new) - 1
    left, right = [], []
    for step in range(1, NEARBY + 1):
        # Every member meets the last one of an earlier progression, and firsts meet firsts.
        for member, anchor in ((np.arange(len(place)), ends), (begins, begins)):
            member = member[progression[member] >= step]
            other = anchor[progression[member] - step]
            distance = place[member] - place[other]
            fits = (name[member] == name[other]) & (distance >= size) & (distance < 2 * size)
            left.append(place[other[fits]])
            right.append(place[member[fits]])
    return np.concatenate(left), np.concatenate(right)


def _same(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backward: bool) -> np.ndarray:
    """How many words are the same from each ``a`` and ``b`` on, or before them."""
    a, b = a.copy(), b.copy()
    first = a.copy()
    for k in range(len(levels) - 1, -1, -1):
        size, n = 1 << k, len(levels[k])
        x, y = (a - size, b - size) if backward else (a, b)
        inside = (x >= 0) & (y < n)
        x, y = np.where(inside, x, 0), np.where(inside, y, 0)
        step = np.where(inside & (levels[k][x] >= 0) & (levels[k][x] == levels[k][y]), size, 0)
        a, b = (a - step, b - step) if backward else (a + step, b + step)
    return np.abs(a - first)


def find_runs(word: np.ndarray, least_words: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, length, period)`` of every run of at least two periods and ``least_words`` words, by start and period."""
    levels = basic_factors(word)
    pairs = [_proposals(factor, 1 << k) for k, factor in enumerate(levels)]
    if not pairs:
        return (np.zeros(0, np.int64),) * 3
    a, b = (np.concatenate(x) for x in zip(*pairs))
    period = b - a
    before = _same(levels, a, b, backward=True)
    start, length = a - before, before + period + _same(levels, a, b, backward=False)
    long = length >= np.maximum(least_words, 2 * period)
    start, length, period = start[long], length[long], period[long]
    # A stretch with a period also has its multiples; the least one counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    least = np.ones(len(start), bool)
    least[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[least], length[least], period[least]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _covered(begins: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the spans."""
    change = np.bincount(begins, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _collapse(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, row: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space."""
    inside = NOT_SPACE[data]
    last = np.zeros(len(data), bool)
    last[:-1] = ~inside[1:]
    last[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    ends = np.flatnonzero(inside & last) + 1
    starts, ends, row = starts[keep], ends[keep], row[keep]
    taken = _covered(starts, ends, len(data))
    # White space follows every word that is not its text's last.
    gaps = ends[:-1][row[:-1] == row[1:]]
    text = data.copy()
    text[gaps] = 32
    taken[gaps] = True
    sizes = np.concatenate([[0], np.cumsum(taken)])[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(text[taken])])


def _block(data: np.ndarray, offsets: np.ndarray, least_words: int) -> tuple[pa.Array, pa.Array]:
    starts = word_starts(data, offsets, NOT_SPACE)
    row = np.searchsorted(offsets, starts, side="right") - 1
    # Equal words of different texts get different hashes, so no run crosses texts.
    start, length, period = find_runs(mix(_word_hashes(data, starts) + row.astype(np.uint64) * np.uint64(BASE)), least_words)
    keep = ~_covered(start + period, start + length, len(starts))
    first_word = np.searchsorted(row, np.arange(len(offsets)))
    found_in = row[start] if len(start) else start
    spans = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - first_word[found_in], length, period)], names=["start", "length", "period"])
    return lists(spans, np.bincount(found_in, minlength=len(offsets) - 1)), _collapse(data, offsets, starts, row, keep)


def collapse_repeats(documents: DataFrame, text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and ``period`` of each run
    with two periods and ``least_words`` words or more, by start and then period.  ``collapsed`` is the
    text with only the first period of each run; its words are joined by one space.  Words end at
    ASCII white space and are compared exactly.  A NULL or empty text has no runs and collapses to an
    empty text.  Columns of these names are replaced.  Memory grows with the longest text, about 300 bytes a word.
    """
    kept = documents.drop("runs", "collapsed")
    at = kept.columns.index(text_col)
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_block(data, offsets, least_words) for _, data, offsets in text_blocks(batch.column(at))]
            for first, (runs, collapsed) in zip(np.cumsum([0] + [len(r) for r, _ in found]).tolist(), found):
                rows = batch.slice(first, len(runs))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, runs.cast(runs_type), collapsed.cast(pa.string())], names=[*batch.schema.names, "runs", "collapsed"]
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(find, f"{fields}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def repetition_report(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of runs of every document, its longest run, and checksums of all runs and of the collapsed text.

    Of runs equally long the one that starts first counts, then the one of least period; the four
    columns of a document without runs are NULL.  ``exponent_milli`` is a thousand times the number of periods.
    """
    found = collapse_repeats(documents.select(id_col, text_col), text_col)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))).alias("longest")
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    length, start, period = F.col("longest.length"), -F.col("longest.start"), -F.col("longest.period")
    return found.select(id_col, "runs", "collapsed", longest).select(
        id_col,
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
