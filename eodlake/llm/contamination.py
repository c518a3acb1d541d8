"""Find benchmark passages inside training texts with an FM-index per batch of documents.

Words are ASCII letters (in lower case) and digits and all characters beyond
ASCII.  A test phrase is a run of ``window`` consecutive words of a benchmark
item, or the whole item if it has fewer.  Each task turns its documents into the
numbers of the benchmark's words, indexes them, searches all phrases backward at
once through the ranks of a wavelet tree, and locates the occurrences from
sampled suffix positions.  A word that no phrase has cannot be part of a match, so
stretches between such words that are shorter than any phrase are left out of the
index.  Documents are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.textarrays import ALPHANUMERIC, lists, mix, text_blocks, words
from eodlake.sources.tables import read_table

WINDOW = 13
# Benchmark text searched in one pass over the documents; more takes more passes.
PASS_BYTES = 32_000_000
SAMPLE_EVERY = 4


class PhraseBook:
    """The distinct phrases of some benchmark items, as places in one array of word numbers (from 1 on).

    Phrases are told apart by hashes of 64 bits.  A phrase takes about 20 bytes, however long it is.
    """

    def __init__(self, item_ids: list[str | None], texts: list[str | None], window: int):
        rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for first, data, offsets in text_blocks(pa.array(texts, pa.string())):
            row, h = words(data, offsets, ALPHANUMERIC)
            rows.append(row + first)
            hashes.append(h)
        row, h = np.concatenate(rows), np.concatenate(hashes)
        self.vocabulary = np.unique(h)
        self.number = (np.searchsorted(self.vocabulary, h) + 1).astype(np.int32)

        n_words = np.bincount(row, minlength=len(texts))
        windows = np.where(n_words > 0, np.maximum(n_words - window, 0) + 1, 0)
        item = np.repeat(np.arange(len(texts)), windows)
        begin = np.arange(len(item)) + np.repeat(np.cumsum(n_words) - n_words - np.cumsum(windows) + windows, windows)
        length = np.minimum(n_words, window)[item]
        code = mix(length.astype(np.uint64))
        for k in range(window):
            inside = np.flatnonzero(length > k)
            code[inside] = mix(code[inside] + self.number[begin[inside] + k].astype(np.uint64))
        _, chosen, phrase = np.unique(code, return_index=True, return_inverse=True)
        self.begin, self.length = begin[chosen].astype(np.int32), length[chosen].astype(np.int32)

        # The items of phrase p are item_ids[item[item_at[p] : item_at[p + 1]]].
        self.item_ids = sorted({x for x in item_ids if x is not None})
        place = {x: k for k, x in enumerate(self.item_ids)}
        named = np.array([place.get(x, -1) for x in item_ids], np.int64)[item]
        pairs = np.unique((phrase * len(place) + named)[named >= 0])
        self.item = (pairs % max(len(place), 1)).astype(np.int32)
        self.item_at = np.searchsorted(pairs, np.arange(len(chosen) + 1) * len(place)).astype(np.int32)

    def items_with(self, phrases: np.ndarray) -> list[str]:
        """Sorted ids of the items that have one of the phrases."""
        found = [self.item[self.item_at[p] : self.item_at[p + 1]] for p in np.unique(phrases)]
        return [self.item_ids[k] for k in np.unique(np.concatenate(found))] if found else []

    def numbers(self, word: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that no phrase has."""
        if len(self.vocabulary) == 0:
            return np.zeros(len(word), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, word), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == word, at + 1, 0)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order; each 0 differs from all others and ends its suffix."""
    n = len(text)
    ends = text == 0
    rank = np.where(ends, np.cumsum(ends) - 1, ends.sum() + text)
    step = 1
    order = np.argsort(rank, kind="stable")
    while True:
        ordered = rank[order]
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if n == 0 or new[order[-1]] == n - 1:
            return order
        key = new * (n + 1)
        key[: n - step] += new[step:] + 1
        rank = key
        order = np.argsort(rank, kind="stable")
        step *= 2


class FMIndex:
    """Backward search over a text of numbers whose runs each end in 0."""

    def __init__(self, text: np.ndarray, symbols: int):
        suffix = suffix_array(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        last = text[suffix - 1]
        self.levels = []
        for bit in reversed(range(int(symbols).bit_length())):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(last) - int(ones.sum())))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        sampled = (suffix % SAMPLE_EVERY == 0) | (text[suffix - 1] == 0)
        self.sampled = sampled
        self.sample_at = np.cumsum(sampled) - 1
        self.samples = suffix[sampled]

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before position ``at`` of the transformed text."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return at - start

    def previous(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one word earlier."""
        at, symbol, start = row, np.zeros_like(row), np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = ones[at + 1] > ones[at]
            symbol |= one.astype(np.int64) << bit
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return self.before[symbol] + at - start

    def find(self, number: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, text position)`` of every occurrence; phrase ``p`` is the ``length[p]`` numbers from ``begin[p]`` on."""
        low, high = np.zeros(len(begin), np.int64), np.full(len(begin), self.before[-1])
        live = np.arange(len(begin))
        for done in range(int(length.max(initial=0))):
            live = live[length[live] > done]
            symbol = number[begin[live] + length[live] - 1 - done].astype(np.int64)
            low[live] = self.before[symbol] + self.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(begin)), count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
        position, walked = np.zeros(len(row), np.int64), 0
        open_ = np.arange(len(row))
        while len(open_):
            done = self.sampled[row]
            position[open_[done]] = self.samples[self.sample_at[row[done]]] + walked
            open_, row = open_[~done], self.previous(row[~done])
            walked += 1
        return phrase, position


def _search(texts: pa.Array, book: PhraseBook) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(words per row, row, start, end, phrase)`` of every occurrence in a batch."""
    n_words = np.zeros(len(texts), np.int64)
    shortest = int(book.length.min()) if len(book.length) else 1
    text, rows, at = [], [], []
    for first, data, offsets in text_blocks(texts):
        row, h = words(data, offsets, ALPHANUMERIC)
        n = np.bincount(row, minlength=len(offsets) - 1)
        n_words[first : first + len(n)] = n
        number = book.numbers(h)
        known = np.flatnonzero(number)
        if len(known) == 0:
            continue
        cut = np.flatnonzero((np.diff(known) > 1) | (np.diff(row[known]) > 0)) + 1
        a, b = np.concatenate([[0], cut]), np.concatenate([cut, [len(known)]])
        a, b = a[b - a >= shortest], b[b - a >= shortest]
        if len(a) == 0:
            continue
        # The runs one after another, each followed by a 0.
        size = b - a + 1
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        word = known[np.minimum(np.repeat(a, size) + inner, len(known) - 1)]
        text.append(np.where(inner == np.repeat(size, size) - 1, 0, number[word]))
        rows.append(row[word] + first)
        at.append(word - (np.cumsum(n) - n)[row[word]])
    if not text:
        nothing = np.zeros(0, np.int64)
        return n_words, nothing, nothing, nothing, nothing
    rows, at = np.concatenate(rows), np.concatenate(at)
    phrase, position = FMIndex(np.concatenate(text), len(book.vocabulary)).find(book.number, book.begin, book.length)
    start = at[position]
    return n_words, rows[position], start, start + book.length[phrase], phrase


def _hits(batches: Iterator[pa.RecordBatch], book: PhraseBook) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, row, start, end, phrase = _search(batch.column(1), book)
        order = np.lexsort((start, row))
        row, start, end, phrase = row[order], start[order], end[order], phrase[order]
        # A span begins where a start lies beyond every earlier end of the row.
        key = row * (int(n_words.max(initial=0)) + 1)
        reach = np.maximum.accumulate(key + end) if len(row) else end
        first = np.concatenate([[True], (row[1:] > row[:-1]) | (key[1:] + start[1:] > reach[:-1])]) if len(row) else np.zeros(0, bool)
        begins = np.flatnonzero(first)
        ends = np.concatenate([begins[1:], [len(row)]]) - 1 if len(row) else begins
        spans = pa.StructArray.from_arrays(
            [pa.array(start[begins], pa.int32()), pa.array((reach - key)[ends], pa.int32())], names=["start", "end"]
        )
        bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
        items = [book.items_with(phrase[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(n_words),
                lists(spans, np.bincount(row[begins], minlength=batch.num_rows)),
                pa.array(items, pa.list_(pa.string())),
            ],
            names=["id", "n_words", "spans", "items"],
        )


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Word spans of every document that repeat a phrase of the benchmark.

    Returns ``id_col``, ``n_words``, ``spans`` (array of merged ``start``/``end``
    word numbers, end exclusive) and ``items`` (sorted ids, as strings, of the items
    with a phrase there).  A NULL or wordless document has no words and no spans; a
    NULL or wordless item has no phrases; repeated items count once; an item whose id
    is NULL gives spans but is not named.  ``id_col`` must not repeat.

    Only ``pass_bytes`` of benchmark text travel to the tasks at a time.  A larger
    benchmark is split by item, and each part takes another pass over the documents.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("body"))
    size = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    passes = int(size // pass_bytes) + 1
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"
    found = None
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "body"), F.lit(passes)) == k).collect() if passes > 1 else items.collect()
        book = documents.sparkSession.sparkContext.broadcast(PhraseBook([r.item for r in part], [r.body for r in part], window))
        hits = texts.mapInArrow(lambda batches, book=book: _hits(batches, book.value), schema)
        found = hits if found is None else found.unionAll(hits)
    if passes > 1:
        found = found.groupBy("id").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    return found.withColumnRenamed("id", id_col)


def words_hit() -> F.Column:
    """How many words the sorted ``spans`` cover; overlapping spans count once."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("n"))

    def add(seen, span):
        fresh = F.greatest(span["end"] - F.greatest(span["start"], seen["reach"]), F.lit(0))
        return F.struct(F.greatest(seen["reach"], span["end"]).alias("reach"), (seen["n"] + fresh).alias("n"))

    return F.aggregate("spans", start, add, lambda seen: seen["n"])


def judge_contamination(found: DataFrame, share: int = 20) -> DataFrame:
    """Add ``n_hit`` and ``contaminated``: at least one word in ``share`` lies in a benchmark passage."""
    hit = found.withColumn("n_hit", words_hit())
    return hit.withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination(spark, tables: str) -> DataFrame:
    """Benchmark passages in every document: words, hit words, items and the verdict."""
    found = find_benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return judge_contamination(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
