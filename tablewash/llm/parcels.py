"""Columns of numbers sent through a shuffle in blocks: one row for each target bucket of a batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def schema(columns: int) -> str:
    return ", ".join(["bucket int", "kind int", "base long", *[f"c{i} binary" for i in range(columns)]])


def narrow(values: np.ndarray, base: int) -> np.ndarray:
    """``values - base`` in the smallest unsigned type that holds them all."""
    least = values.view(np.uint64) - np.uint64(base % (1 << 64))
    top = int(least.max(initial=0))
    return least.astype(np.uint16 if top < 1 << 16 else np.uint32 if top < 1 << 32 else np.uint64)


def parcels(bucket: np.ndarray, kind: int, columns: list[np.ndarray], base: int = 0, width: int = 0) -> pa.RecordBatch:
    """The rows of ``columns`` by bucket; ``width`` fills up with empty columns."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    ends = np.append(cuts, len(bucket))
    blocks = []
    for column in columns:
        column = np.ascontiguousarray(column[order])
        size = column.nbytes // max(len(column), 1)
        blocks.append(pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer((ends * size).astype(np.int32)), pa.py_buffer(column)]))
    blocks += [pa.nulls(len(cuts), pa.binary())] * (width - len(columns))
    head = [pa.array(bucket[cuts], pa.int32()), pa.array(np.full(len(cuts), kind, np.int32)), pa.array(np.full(len(cuts), base, np.int64))]
    return pa.RecordBatch.from_arrays([*head, *blocks], ["bucket", "kind", "base", *[f"c{i}" for i in range(len(blocks))]])


def opened(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, int, list[memoryview]]]:
    """Bucket, kind, base and the columns' bytes of each parcel."""
    for batch in batches:
        head = zip(*(batch.column(i).to_pylist() for i in range(3)))
        for i, (bucket, kind, base) in enumerate(head):
            yield bucket, kind, base, [batch.column(c)[i].as_buffer() for c in range(3, batch.num_columns)]


def sent(rows: DataFrame, parts: int) -> DataFrame:
    """Parcels of a bucket brought together."""
    return rows.repartition(parts, "bucket")
