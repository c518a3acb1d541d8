"""Remove every byte that belongs to a long string found elsewhere in the corpus.

Two equal strings of ``length`` bytes have the same sampled places: those whose next
``GRAM`` bytes hash lowest among all places in the string.  So only the suffixes at
sampled places are compared, each with the bytes around it that a repeated string
through that place can reach.

1. Sampled places whose next bytes occur once are dropped.  Where the whole
   surroundings occur twice, all of them are repeated, and nothing is left to compare.
2. For the others, each task sorts its suffixes into runs and front-codes them: of each
   suffix it sends only what differs from the one before.  Runs that can share prefixes
   meet in one task, where a loser tree merges them and knows from earlier comparisons
   how many bytes two suffixes share.
3. The shared lengths of neighbours in the merged order, with the bytes to the left of
   each place, tell which strings through it are repeated.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.exchange import SLOTS_PER_PARTITION, exchange, runs
from eodlake.llm.textarrays import BASE, INVERSE, mix, powers, text_blocks
from eodlake.sources.snapshots import run_folder, write_snapshot
from eodlake.sources.tables import read_table

LENGTH = 400
GRAM = 200
PLACE = np.dtype([("key", "<u8"), ("around", "<u8"), ("doc", "<i8"), ("at", "<i8")])


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def sampled_places(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(place, hash of its next bytes, hash of its surroundings)`` in one text.

    The surroundings are all strings of ``length`` bytes that start up to ``length - gram`` bytes earlier.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    inverse = powers(INVERSE, len(data) + 1)
    h = mix((sums[gram:] - sums[:-gram]) * inverse[: len(data) - gram + 1])
    width = length - gram + 1
    lowest = sliding_min(h, width)
    # A place is sampled if it is the lowest of any window that holds it.
    covered = np.zeros(len(h) + width - 1, np.uint64)
    covered[width - 1 : width - 1 + len(lowest)] = lowest
    highest = ~sliding_min(~covered, width)
    place = np.flatnonzero(highest[: len(h)] == h)
    left, right = np.maximum(place - (length - gram), 0), np.minimum(place + length, len(data))
    around = mix((sums[right] - sums[left]) * inverse[left]) ^ mix(((place - left) * 4096 + right - place).astype(np.uint64))
    return place, h[place], around


def _places(batch: pa.RecordBatch, length: int, gram: int) -> Iterator[np.ndarray]:
    ids = batch.column(0).to_numpy()
    for first, data, offsets in text_blocks(batch.column(1)):
        for r in np.flatnonzero(np.diff(offsets) >= length):
            place, key, around = sampled_places(data[offsets[r] : offsets[r + 1]], length, gram)
            out = np.empty(len(place), PLACE)
            out["key"], out["around"], out["doc"], out["at"] = key, around, ids[first + r], place
            yield out


def _sort_out(records: np.ndarray) -> dict[str, np.ndarray]:
    """Places whose next bytes repeat: ``whole`` if their surroundings do, ``compare`` if they must be compared."""
    records = records[np.lexsort((records["at"], records["doc"], records["around"], records["key"]))]
    begins, size = runs(records["key"], records["around"])
    key_begins, kinds = runs(records["key"][begins])
    whole = np.repeat(size > 1, size)
    # One place stands for all with the same surroundings.
    compare = np.zeros(len(records), bool)
    compare[begins] = np.repeat(kinds > 1, kinds)
    keep = whole | compare
    r = records[keep]
    return {"key": r["key"].view(np.int64), "doc": r["doc"], "at": r["at"], "whole": whole[keep], "compare": compare[keep]}


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """How many bytes ``a`` and ``b`` share, of which the first ``known`` are not looked at again."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def front_code(ordered: list[bytes]) -> bytes:
    """Sorted strings, each as the length shared with the one before and the rest."""
    out, before = [], b""
    for x in ordered:
        n = shared_prefix(before, x, 0)
        out.append(struct.pack("<HH", n, len(x) - n) + x[n:])
        before = x
    return b"".join(out)


def decode_run(data: bytes) -> Iterator[tuple[int, bytes]]:
    """``(length shared with the string before, string)`` of a front-coded run."""
    at, before = 0, b""
    while at < len(data):
        n, rest = struct.unpack_from("<HH", data, at)
        before = before[:n] + data[at + 4 : at + 4 + rest]
        at += 4 + rest
        yield n, before


def merge_runs(sorted_runs: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """Merge front-coded runs by a loser tree: ``(length shared with the string before, run, string)``.

    Every waiting string carries the length it shares with the last winner.  Of two strings the one
    that shares more comes first; only equal lengths need a look at the bytes, from there on.
    """
    size = 1 << max(len(sorted_runs) - 1, 0).bit_length()
    heads = [decode_run(x) for x in sorted_runs]
    waiting: list[tuple[int, bytes] | None] = [next(h, None) for h in heads] + [None] * (size - len(heads))
    waiting = [None if x is None else (0, x[1]) for x in waiting]

    def play(a: int, b: int) -> tuple[int, int]:
        """``(winner, loser)``; the loser's shared length is then that with the winner."""
        x, y = waiting[a], waiting[b]
        if y is None or (x is not None and x[0] > y[0]):
            return a, b
        if x is None or x[0] < y[0]:
            return b, a
        n = shared_prefix(x[1], y[1], x[0])
        if x[1][n:] <= y[1][n:]:
            waiting[b] = n, y[1]
            return a, b
        waiting[a] = n, x[1]
        return b, a

    losers = [0] * size
    winners = list(range(size))
    level = size
    while level > 1:
        level //= 2
        played = [play(winners[2 * i], winners[2 * i + 1]) for i in range(level)]
        losers[level : 2 * level] = [loser for _, loser in played]
        winners = [winner for winner, _ in played]
    winner = winners[0]
    while waiting[winner] is not None:
        shared, text = waiting[winner]
        yield shared, winner, text
        # The next string of a run shares with the winner what it shares with its own predecessor.
        waiting[winner] = next(heads[winner], None)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _suffix_runs(batches: Iterator[pa.RecordBatch], slots: int, length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Each task's suffixes to compare, sorted and front-coded, one run per slot."""
    for batch in batches:
        by_slot: dict[int, list[tuple[bytes, bytes, int, int]]] = {}
        for doc, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data = text.as_py()
            for p in places.as_py():
                at = p["at"]
                suffix = struct.pack(">q", p["key"]) + data[at : at + length]
                by_slot.setdefault(p["key"] % slots, []).append((suffix, data[max(at - length + gram, 0) : at], doc, at))
        out = []
        for slot, found in by_slot.items():
            found.sort()
            out.append((slot, front_code([x[0] for x in found]), [x[1] for x in found], [x[2] for x in found], [x[3] for x in found]))
        types = [pa.int32(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64())]
        columns = zip(*out) if out else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["slot", "run", "left", "doc", "at"])


def repeated_around(shared: np.ndarray, size: np.ndarray, left: list[bytes], length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes with equal next bytes, in order: the most and the fewest bytes before each place at which a repeated string starts.

    ``shared``: bytes each suffix shares with the one before; ``size``: bytes of the suffix, at most ``length``.
    Places in no repeated string get -1.
    """
    reach = length - gram + 1
    back = np.arange(reach)
    # Hashes of the last 0, 1, 2... bytes before each place.
    before = np.zeros((len(left), reach), np.uint64)
    have = np.array([len(x) for x in left])
    for i, x in enumerate(left):
        before[i, 1 : len(x) + 1] = np.frombuffer(x, np.uint8)[::-1]
    before = mix(np.cumsum((before + np.uint64(1)) * powers(BASE, reach), axis=1, dtype=np.uint64))
    first, last = np.full(len(left), -1), np.full(len(left), -1)
    step = max(1, 1_000_000 // len(left))
    for a in range(0, reach, step):
        b = back[a : a + step]
        # Strings that start b bytes earlier are equal if enough bytes after and all b bytes before the places are.
        group = np.cumsum(shared[:, None] < length - b, axis=0).astype(np.uint64)
        key = mix(before[:, b] + group * np.uint64(INVERSE))
        order = np.argsort(key, axis=0, kind="stable")
        fits = (have[:, None] >= b) & (size[:, None] >= length - b)
        ordered = np.take_along_axis(key, order, axis=0)
        same = (ordered[1:] == ordered[:-1]) & np.take_along_axis(fits, order, axis=0)[1:]
        twice = np.zeros(key.shape, bool)
        twice[1:] |= same
        twice[:-1] |= same
        found = np.zeros(key.shape, bool)
        np.put_along_axis(found, order, twice, axis=0)
        any_ = found.any(axis=1)
        first[any_] = a + len(b) - 1 - np.argmax(found[any_, ::-1], axis=1)
        last[any_ & (last < 0)] = a + np.argmax(found[any_ & (last < 0)], axis=1)
    return first, last


def _merge(table: pa.Table, length: int, gram: int) -> pa.Table:
    """Repeated stretches around the places of one slot."""
    rows = table.to_pylist()
    taken = [0] * len(rows)
    out: dict[str, list[np.ndarray]] = {"doc": [], "start": [], "end": []}
    group: list[tuple[int, int, bytes, int, int]] = []

    def settle() -> None:
        if len(group) < 2:
            return
        shared, size, left, doc, at = zip(*group)
        first, last = repeated_around(np.array((0, *shared[1:])), np.array(size), list(left), length, gram)
        keep = first >= 0
        place = np.array(at)[keep]
        out["doc"].append(np.array(doc)[keep])
        out["start"].append(place - first[keep])
        out["end"].append(place - last[keep] + length)

    for shared, run, text in merge_runs([r["run"] for r in rows]):
        # The first 8 bytes are the key that the suffixes of a group have in common.
        if shared < 8:
            settle()
            group = []
        i = taken[run]
        taken[run] += 1
        group.append((shared - 8, len(text) - 8, rows[run]["left"][i], rows[run]["doc"][i], rows[run]["at"][i]))
    settle()
    return pa.table({k: np.concatenate(v).astype(np.int64) if v else np.zeros(0, np.int64) for k, v in out.items()})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text outside its stretches."""
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            data, parts, at, n = text.as_py() or b"", [], 0, 0
            for s in sorted(found.as_py() or [], key=lambda s: s["start"]):
                end = min(s["end"], len(data))
                if s["start"] > at or at == n == 0:
                    parts.append(data[at : s["start"]])
                    n += 1
                at = max(at, end)
            parts.append(data[at:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
            spans.append(n)
        columns = [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc", "kept", "n_removed", "n_spans"])


def remove_repeated_strings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``id_col, kept, n_removed, n_spans``: the UTF-8 bytes of each text outside all repeated strings.

    A byte goes if any string of ``length`` bytes that holds it also starts at another place of any
    document, the same one included; all copies go.  ``kept`` joins the rest and may cut a
    character in two; ``n_spans`` counts the stretches removed.  ``id_col`` holds unique integers; rows without one are
    left out.  A NULL or empty text keeps nothing and loses nothing.  ``gram`` is at most ``length``.
    """
    spark = documents.sparkSession
    slots = SLOTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).filter("doc is not null")
    places = exchange(
        rows, lambda b: _places(b, length, gram), PLACE, _sort_out, "key bigint, doc bigint, at bigint, whole boolean, compare boolean"
    )
    places = write_snapshot(places, run_folder(spark, "suffix_dedup"), "places")
    whole = places.filter("whole").select("doc", F.greatest(F.col("at") - (length - gram), F.lit(0)).alias("start"), (F.col("at") + length).alias("end"))
    wanted = places.filter("compare").groupBy("doc").agg(F.collect_list(F.struct("key", "at")).alias("places"))
    data = rows.withColumn("text", F.col("text").cast("binary"))
    suffixes = data.join(wanted, "doc").select("doc", "text", "places").mapInArrow(
        lambda x: _suffix_runs(x, slots, length, gram), "slot int, run binary, left array<binary>, doc array<bigint>, at array<bigint>"
    )
    compared = suffixes.groupBy("slot").applyInArrow(lambda t: _merge(t, length, gram), "doc bigint, start bigint, end bigint")
    stretches = whole.unionByName(compared).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    cut = data.join(stretches, "doc", "left").select("doc", "text", "found").mapInArrow(_cut, "doc bigint, kept binary, n_removed bigint, n_spans bigint")
    return cut.withColumnRenamed("doc", id_col)


def documents_without_repeated_strings(spark, tables: str) -> DataFrame:
    """What is left of every document after all strings of 400 bytes that repeat are removed, with sizes and checksum.

    ``text`` is the rest as valid UTF-8: a character that a removal cut in two is marked by U+FFFD.
    """
    cut = remove_repeated_strings(read_table(spark, tables, "documents"))
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
