"""Words, hashes and shingles of whole Arrow text columns, without a loop per word.

A text column is handled as one array of UTF-8 bytes.  A string's hash is the
polynomial ``sum((byte + 1) * BASE**i)`` modulo 2**64, so the hash of any stretch
follows from running sums, and is mixed before use.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

# ASCII capitals to small letters; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes of words cut at white space (space, tab, line feed to carriage return).
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

# Bytes of words made of letters and digits; bytes of other alphabets all count.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def text_blocks(column: pa.Array, block_bytes: int = 500_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, row offsets)`` of consecutive rows of about ``block_bytes``.

    NULL texts are empty.  A longer text is a block of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_starts(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> np.ndarray:
    """Where each word starts: the longest runs of ``word_bytes`` inside a row."""
    inside = word_bytes[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[first] = inside[first]
    return np.flatnonzero(start)


def words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, start: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of each word in order, in lower case."""
    if start is None:
        start = word_starts(data, offsets, word_bytes)
    if len(start) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = (LOWER[data].astype(np.uint64) + np.uint64(1)) * word_bytes[data]
    value *= powers(BASE, len(data))
    h = np.add.reduceat(value, start) * powers(INVERSE, len(data))[start]
    return np.searchsorted(offsets, start, side="right") - 1, mix(h)


def shingles(row: np.ndarray, word: np.ndarray, rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of every run of ``width`` words; a row with fewer words has them all as one run."""
    n = np.bincount(row, minlength=rows)
    last = np.cumsum(n)
    factor = powers(BASE, width + 1)
    h = np.zeros(len(word), np.uint64)
    for i in range(min(width, len(word))):
        part = word[i:] * factor[i]
        if 0 < i:
            part = np.where(row[i:] == row[: len(row) - i], part, np.uint64(0))
        h[: len(part)] += part
    left = last[row] - np.arange(len(row))
    start = last[row] - n[row]
    keep = (left >= width) | ((n[row] < width) & (np.arange(len(row)) == start))
    return row[keep], mix(h[keep] + np.minimum(n[row[keep]], width).astype(np.uint64))


def lists(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into one list per row."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))
