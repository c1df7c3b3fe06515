"""Send many small entries through a shuffle as a few rows of packed arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def packet_schema(columns: int) -> str:
    return ", ".join(["part int", *(f"c{k} binary" for k in range(columns))])


def packets(part: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per part, with the entries of each column that go there."""
    if not len(part):
        return
    order = np.argsort(part, kind="stable")
    filled, first = np.unique(part[order], return_index=True)
    cells = [[x.tobytes() for x in np.split(c[order], first[1:])] for c in columns]
    names = ["part", *(f"c{k}" for k in range(len(columns)))]
    yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), *(pa.array(c, pa.binary()) for c in cells)], names)


def unpacked(batches: Iterable[pa.RecordBatch], *kinds: type) -> list[np.ndarray]:
    """All entries that reached a task, column by column."""
    found: list[list[np.ndarray]] = [[np.zeros(0, kind)] for kind in kinds]
    for batch in batches:
        for k, kind in enumerate(kinds):
            found[k] += [np.frombuffer(x, kind) for x in batch.column(k + 1).to_pylist()]
    return [np.concatenate(x) for x in found]
