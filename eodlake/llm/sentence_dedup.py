"""Remove passages that repeat across a corpus, by runs of consecutive sentences.

Every run of three consecutive sentences is hashed, and so is any shorter run with many
words.  Where three sentences have few words, as in lists and verse, the run goes on until it
has enough.  Equal hashes meet across all documents.  The first occurrence, by document
id and place, stays; sentences covered by any other occurrence are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.exchange import exchange, runs
from eodlake.llm.textarrays import BASE, INVERSE, NOT_SPACE, mix, powers, text_blocks, word_starts, words
from eodlake.sources.tables import read_table

SENTENCES = 3
# Fewest words of a run of three or more, two and one sentences.
LEAST_WORDS = {3: 15, 2: 25, 1: 30}
SPAN = np.dtype([("key", "<u8"), ("doc", "<i8"), ("at", "<i4"), ("size", "<i4")])

ENDS_SENTENCE = np.zeros(256, dtype=bool)
ENDS_SENTENCE[[ord(c) for c in ".!?"]] = True
WIDE_STOPS = [c.encode() for c in "。！？｡"]


def after_wide_stops(data: np.ndarray) -> np.ndarray:
    """Whether a full stop, question or exclamation mark of East Asian scripts ends before each place, and before the end."""
    found = np.zeros(len(data) + 1, bool)
    for a, b, c in WIDE_STOPS:
        found[3:] |= (data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c)
    return found


def unspaced_words(data: np.ndarray) -> np.ndarray:
    """At each byte, four times the words that end there in scripts without spaces between words.

    Two Chinese or Japanese letters count as a word, and so do four Thai, Lao, Khmer or Burmese ones.
    """
    quarters = np.zeros(len(data), np.int64)
    quarters[(data >= 0xE3) & (data <= 0xE9)] = 2
    lead, second = data[:-1], data[1:]
    thai = (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    quarters[:-1][thai | (lead == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F])] = 1
    return quarters


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(first byte, row, hash, words)`` of each sentence.

    A sentence ends with a word that ends in a full stop, question or exclamation mark, at a
    line feed, or with its text.  The wide stops of East Asian scripts end one without white
    space after them.  The hash leaves out case and white space.
    """
    start = word_starts(data, offsets, NOT_SPACE)
    unspaced = len(data) > 2 and bool((data >= 0xE0).any())
    if unspaced:
        closed = after_wide_stops(data)
        # Of several stops in a row the last one ends the sentence.
        cut = np.flatnonzero(closed[:-1] & NOT_SPACE[data])
        cut = cut[~closed[np.minimum(cut + 3, len(data))]]
        start = np.union1d(start, cut)
    row, word = words(data, offsets, NOT_SPACE, start)
    if len(start) == 0:
        return start, row, word, row
    # The last byte of a word stands before white space or the next row.
    gaps = np.flatnonzero(~NOT_SPACE[data])
    end = np.minimum(np.append(gaps, len(data))[np.searchsorted(gaps, start)], offsets[row + 1])
    end = np.minimum(end, np.append(start[1:], len(data)))
    lines = np.cumsum(data == 10)
    new = np.ones(len(start), bool)
    new[1:] = ENDS_SENTENCE[data[end[:-1] - 1]] | (lines[start[1:]] > lines[start[:-1]]) | (row[1:] > row[:-1])
    if unspaced:
        new[1:] |= closed[end[:-1]]
    first = np.flatnonzero(new)
    n = np.diff(first, append=len(start))
    if unspaced:
        n = np.maximum(n, np.add.reduceat(unspaced_words(data), start[first]) // 4)
    h = np.add.reduceat(word * powers(BASE, len(word)), first) * powers(INVERSE, len(word))[first]
    return start[first], row[first], mix(h), n


def _spans(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    ids = batch.column(0).to_numpy()
    for first, data, offsets in text_blocks(batch.column(1)):
        _, row, h, n = sentences(data, offsets)
        begins, size = runs(row)
        at = np.arange(len(row)) - np.repeat(begins, size)
        total, key = np.zeros(len(row), np.int64), np.zeros(len(row), np.uint64)
        for k in range(1, SENTENCES + 1):
            last = len(row) - k + 1
            if last <= 0:
                break
            total[:last] += n[k - 1 :]
            key[:last] = mix(key[:last] * np.uint64(BASE) + h[k - 1 :])
            keep = np.flatnonzero((row[k - 1 :] == row[:last]) & (total[:last] >= LEAST_WORDS[k]))
            out = np.empty(len(keep), SPAN)
            out["key"], out["doc"], out["at"], out["size"] = key[keep], ids[first + row[keep]], at[keep], k
            yield out
        yield from _long_runs(row, h, n, at, ids[first:])


def _long_runs(row: np.ndarray, h: np.ndarray, n: np.ndarray, at: np.ndarray, ids: np.ndarray) -> Iterator[np.ndarray]:
    """The shortest runs with enough words from and up to each sentence, where that takes more than ``SENTENCES``.

    Together they cover every sentence of a passage, so that neither its begin nor its end is left over.
    """
    if len(row) == 0:
        return
    ends = np.cumsum(n)
    before, every = ends - n, np.arange(len(row))
    last = np.searchsorted(ends, before + LEAST_WORDS[SENTENCES])
    first = np.searchsorted(before, ends - LEAST_WORDS[SENTENCES], side="right") - 1
    ahead = np.flatnonzero((last < len(row)) & (last - every >= SENTENCES))
    back = np.flatnonzero((first >= 0) & (every - first >= SENTENCES))
    both = np.unique(np.concatenate([ahead * len(row) + last[ahead], first[back] * len(row) + back]))
    begin, end = both // len(row), both % len(row)
    inside = row[begin] == row[end]
    begin, end = begin[inside], end[inside]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * powers(BASE, len(h)), dtype=np.uint64)])
    out = np.empty(len(begin), SPAN)
    out["doc"], out["at"], out["size"] = ids[row[begin]], at[begin], end + 1 - begin
    out["key"] = mix((sums[end + 1] - sums[begin]) * powers(INVERSE, len(h))[begin] + out["size"].astype(np.uint64))
    yield out


def _repeats(records: np.ndarray) -> dict[str, np.ndarray]:
    """All but the first record of each key."""
    records = records[np.lexsort((records["at"], records["doc"], records["key"]))]
    again = np.ones(len(records), bool)
    again[runs(records["key"])[0]] = False
    records = records[again]
    return {"doc": records["doc"], "at": records["at"], "size": records["size"]}


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the sentences that spans cover, each with the white space after it."""
    for batch in batches:
        texts, total, removed = [], [], []
        for first, data, offsets in text_blocks(batch.column(1)):
            start, row, _, _ = sentences(data, offsets)
            bounds = np.searchsorted(row, np.arange(len(offsets)))
            for r in range(len(offsets) - 1):
                spans = batch.column(2)[first + r].as_py() or []
                own = start[bounds[r] : bounds[r + 1]]
                gone = np.zeros(len(own), bool)
                for s in spans:
                    gone[s["at"] : s["at"] + s["size"]] = True
                total.append(len(own))
                removed.append(int(gone.sum()))
                if not gone.any():
                    texts.append(batch.column(1)[first + r].as_py())
                    continue
                edges = np.concatenate([own, offsets[r + 1 : r + 2]])
                lead = data[offsets[r] : own[0]].tobytes()
                texts.append((lead + b"".join(data[edges[i] : edges[i + 1]].tobytes() for i in np.flatnonzero(~gone))).decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            names=["doc", "text", "n_sentences", "n_removed"],
        )


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text_col, n_sentences, n_removed``: each text without passages that stand earlier in the corpus.

    ``id_col`` holds unique integers; rows without one are left out.  A NULL text stays NULL and
    an empty one empty.  A document whose every sentence repeats keeps an empty text.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).filter("doc is not null")
    repeats = exchange(rows, _spans, SPAN, _repeats, "doc bigint, at int, size int")
    spans = repeats.groupBy("doc").agg(F.collect_list(F.struct("at", "size")).alias("spans"))
    cleaned = rows.join(spans, "doc", "left").select("doc", "text", "spans").mapInArrow(
        _without, "doc bigint, text string, n_sentences bigint, n_removed bigint"
    )
    return cleaned.toDF(id_col, text_col, "n_sentences", "n_removed")


def documents_without_repeats(spark, tables: str) -> DataFrame:
    """Every document without the passages that an earlier document, or an earlier place in it, has."""
    return remove_repeated_passages(read_table(spark, tables, "documents"))
