"""Encode texts into SentencePiece ids and back, sharing work between words with common prefixes.

A text is cut before its spaces.  Each task sorts the distinct words it has not met
before, which walks their trie depth-first: a word goes on from the forward states of the prefix it shares with the
word before.  For the model's merge rule (byte-pair encoding) the forward state of a prefix is the last piece
of its encoding.  A piece may end a prefix if the pair it makes with the piece before
stays apart when encoded alone; exactly one piece does.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.textarrays import BASE, INVERSE, lists, mix, powers, text_blocks
from eodlake.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Remembered pairs of pieces before the memory starts afresh.
MOST_PAIRS = 300_000
# Remembered words before the memory starts afresh; about 25 bytes each.
MOST_WORDS = 1_000_000


class Pieces:
    """The pieces of a byte-pair model with byte fallback, without text normalization, which puts a space before each text."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.id, self.score, self.bytes = {}, {}, [b""] * len(ids)
        for i in ids:
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (source.is_control(i) or source.is_unknown(i)):
                self.id[piece], self.score[piece] = i, source.get_score(i)
                self.bytes[i] = piece.replace(SPACE, " ").encode()
        self.byte_id = {self.bytes[i][0]: i for i in ids if source.is_byte(i)}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.memory = WordMemory(np.min_scalar_type(len(self.bytes)))
        # Lengths of the longer pieces that end in three given characters, longest first.
        ending: dict[str, set[int]] = {}
        for piece in self.id:
            if len(piece) > 2:
                ending.setdefault(piece[-3:], set()).add(len(piece))
                if piece[-2:] in self.id:
                    ending[piece[-3:]].add(2)
        self.ending = {k: sorted(v, reverse=True) for k, v in ending.items()}

    def merge(self, word: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until none make a piece."""
        part: list[str] = list(word)
        before, after = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        queue: list[tuple[float, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if 0 <= i and j < len(part) and (piece := part[i] + part[j]) in self.score:
                heapq.heappush(queue, (-self.score[piece], i, j, len(piece)))

        for i in range(len(part) - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, size = heapq.heappop(queue)
            if not part[i] or not part[j] or after[i] != j or len(part[i]) + len(part[j]) != size:
                continue
            part[i], part[j] = part[i] + part[j], ""
            after[i] = after[j]
            if after[j] < len(part):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [x for x in part if x]

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether ``a`` and ``b`` are the encoding of their joined text; an empty ``a`` asks for ``b`` alone."""
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= MOST_PAIRS:
                self.pairs.clear()
            known = self.pairs[a, b] = self.merge(a + b) == ([a, b] if a else [b])
        return known

    def ids(self, pieces: list[str]) -> list[int]:
        try:
            return [self.id[p] for p in pieces]
        except KeyError:
            return [i for p in pieces for i in ([self.id[p]] if p in self.id else [self.byte_id[x] for x in p.encode("utf-8", "surrogatepass")])]

    def encode_sorted(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of each word; words in order, so that neighbours share prefixes."""
        before, last = "", [""]  # last[i]: the piece that ends the encoding of the first i characters
        vocabulary, ending, pairs, apart, two = self.id, self.ending, self.pairs, self.stay_apart, (2,)
        for word in words:
            if word.startswith(SPACE * 2):
                # Pieces of several spaces may score alike, which pairs cannot tell apart.
                yield self.ids(self.merge(word))
                continue
            same = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                same += 1
            del last[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                for size in ending.get(word[end - 3 : end] if end > 2 else "", two):
                    if size <= end:
                        piece = word[end - size : end]
                        if piece in vocabulary:
                            pair = last[end - size], piece
                            if pairs[pair] if pair in pairs else apart(*pair):
                                last.append(piece)
                                break
                else:
                    last.append(word[end - 1])
            before, end, pieces = word, len(word), []
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            pieces.reverse()
            yield self.ids(pieces)


def _spaced(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets, word starts, word hashes)`` of texts with a space put before each.

    A word starts with its spaces.
    """
    for first, data, offsets in text_blocks(pc.replace_substring(texts, SPACE, " "), 500_000):
        filled = np.flatnonzero(np.diff(offsets))
        data = np.insert(data, offsets[filled], 32)
        offsets = offsets + np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[offsets[:-1][filled]] = True
        start = np.flatnonzero(begins)
        h = start.astype(np.uint64)
        if len(start):
            h = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), start) * powers(INVERSE, len(data))[start]
        yield first, data, offsets, start, mix(h)


class WordMemory:
    """Encoded words by hash, kept in flat arrays from one batch of a Python worker to the next."""

    def __init__(self, ids_type: np.dtype) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begins, self.size, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, ids_type)

    def unknown(self, keys: np.ndarray) -> np.ndarray:
        """Which of the keys are new."""
        if len(self.keys) == 0:
            return np.ones(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] != keys

    def add(self, keys: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        begins = (np.cumsum(size) - size + len(self.ids)).astype(np.int32)
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.begins, self.size = np.concatenate([self.begins, begins])[order], np.concatenate([self.size, size])[order]
        self.ids = np.concatenate([self.ids, ids])

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids of all words in a row, ids per word)``."""
        at = np.searchsorted(self.keys, keys)
        n = self.size[at]
        return self.ids[np.repeat(self.begins[at] - np.cumsum(n) + n, n) + np.arange(n.sum())], n


def _encode(batches: Iterator[pa.RecordBatch], pieces: Pieces, text_at: int, names: list[str], decode: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets, start, h in _spaced(batch.column(text_at)):
            if len(pieces.memory.keys) > MOST_WORDS:
                pieces.memory = WordMemory(pieces.memory.ids.dtype)
            distinct, at = np.unique(h, return_index=True)
            new = pieces.memory.unknown(distinct)
            ends = np.append(start[1:], len(data))
            spans = zip(distinct[new].tolist(), start[at[new]].tolist(), ends[at[new]].tolist())
            words = sorted((data[a:b].tobytes().decode("utf-8", "surrogatepass").replace(" ", SPACE), key) for key, a, b in spans)
            ids, size = array("i"), array("i")
            for x in pieces.encode_sorted([w for w, _ in words]):
                ids.extend(x)
                size.append(len(x))
            pieces.memory.add(np.array([key for _, key in words], np.uint64), np.array(size, np.int32), np.array(ids, pieces.memory.ids.dtype))
            out, n = pieces.memory.look_up(h)
            total = np.concatenate([[0], np.cumsum(n)])[np.searchsorted(start, offsets)]
            rows = batch.slice(first, len(offsets) - 1)
            found = lists(out.astype(np.int32), np.diff(total))
            yield pa.RecordBatch.from_arrays([*rows.columns, found, *([decoded(found, pieces)] if decode else [])], names=names)


def decoded(ids: pa.Array, pieces: Pieces) -> pa.Array:
    """The text of each list of ids; NULL for NULL."""
    texts = []
    for x in ids:
        data = b"".join(map(pieces.bytes.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else None
        texts.append(None if data is None else data[data.startswith(b" ") :].decode("utf-8", "replace"))
    return pa.array(texts, pa.string())


def load_pieces(folder: str | None = None) -> Pieces:
    """The model in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return Pieces(f.read())


def _fields(df: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema)


def encode_texts(documents: DataFrame, pieces: Pieces, text_col: str = "text", ids_col: str = "piece_ids", decoded_col: str | None = None) -> DataFrame:
    """Add ``ids_col``, the piece ids of every whole text; a NULL or empty text has none.

    ``decoded_col`` names a further column for the text that the ids stand for.  It equals the text
    but for the character U+2581, which the model writes for a space.  Columns of these names are replaced.
    """
    added = [ids_col, *([decoded_col] if decoded_col else [])]
    kept = documents.drop(*added)
    sent = documents.sparkSession.sparkContext.broadcast(pieces)
    at, names = kept.columns.index(text_col), [*kept.columns, *added]
    schema = _fields(kept) + f"`{ids_col}` array<int>" + (f", `{decoded_col}` string" if decoded_col else "")
    return kept.mapInArrow(lambda x: _encode(x, sent.value, at, names, decoded_col is not None), schema)


def decode_texts(encoded: DataFrame, pieces: Pieces, ids_col: str = "piece_ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the text that ``ids_col`` stands for; NULL for NULL.  A column of that name is replaced."""
    kept = encoded.drop(text_col)
    sent = encoded.sparkSession.sparkContext.broadcast(pieces)
    at, names = kept.columns.index(ids_col), [*kept.columns, text_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded(batch.column(at), sent.value)], names=names)

    return kept.mapInArrow(decode, _fields(kept) + f"`{text_col}` string")


def encoded_documents(spark, tables: str) -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to the same text."""
    encoded = encode_texts(read_table(spark, tables, "documents").select("doc_id", "text"), load_pieces(), decoded_col="decoded")
    same = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), SPACE, " ")
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), same.alias("round_trip"), "piece_ids")
