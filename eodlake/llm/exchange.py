"""Exchange of many small keyed records between tasks as packed arrays.

Each task sorts its records into slots by key and sends one binary value per slot,
which takes a fraction of the space and time of one row per record.  All records of
a key meet in one slot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLOTS_PER_PARTITION = 4


def pack(records: np.ndarray, slots: int) -> pa.RecordBatch:
    """One ``(slot, records)`` row for each slot that has records; ``records`` has a field ``key``."""
    slot = (records["key"] % np.uint64(slots)).astype(np.int64)
    order = np.argsort(slot, kind="stable")
    records, slot = records[order], slot[order]
    begins = np.flatnonzero(np.diff(slot, prepend=-1))
    ends = np.append(begins[1:], len(slot))
    blobs = [records[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
    return pa.RecordBatch.from_arrays([pa.array(slot[begins], pa.int32()), pa.array(blobs, pa.binary())], names=["slot", "records"])


def exchange(
    rows: DataFrame,
    make: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    dtype: np.dtype,
    use: Callable[[np.ndarray], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Make records from each Arrow batch, bring equal keys together, and use each slot's records at once.

    A slot holds its share of all records, ``spark.sql.shuffle.partitions`` times four
    slots in all, so that setting must grow with the data.
    """
    slots = SLOTS_PER_PARTITION * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [x for x in make(batch) if len(x)]
            if parts:
                yield pack(np.concatenate(parts), slots)

    def receive(table: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(x.as_py() for x in table.column("records")), dtype=dtype)
        return pa.table(use(records))

    return rows.mapInArrow(send, "slot int, records binary").groupBy("slot").applyInArrow(receive, schema)


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(first row, size)`` of each run of equal keys in sorted arrays."""
    if len(keys[0]) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    begins = np.flatnonzero(new)
    return begins, np.diff(begins, append=len(new))
