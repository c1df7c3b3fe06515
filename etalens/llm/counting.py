"""Exact sums of large count vectors over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from etalens.llm.storage import hand_back_memory

#: Entries of a vector that travel in one row.
SLICE = 1 << 16


def summed_vector(
    df: DataFrame, size: int, count: Callable[[pa.RecordBatch, np.ndarray], None], kind: type[np.integer] = np.int64
) -> np.ndarray:
    """The sum over all tasks of a vector of ``size`` counts, to which ``count`` adds each batch.

    Only vectors move, in slices that many tasks sum side by side; what reaches the driver has
    the fixed size of one vector.  It comes as numbers of ``kind``, where larger sums stand at its maximum.
    """

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            count(batch, total)
        for k in range(0, size, SLICE):
            part = total[k : k + SLICE]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([k // SLICE], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["slice", "counts"])

    def add(slices: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in slices["counts"])
        return pd.DataFrame({"slice": slices["slice"][:1], "counts": [total.tobytes()]})

    schema = "slice int, counts binary"
    out = np.zeros(size, kind)
    for row in df.mapInArrow(partial, schema).groupBy("slice").applyInPandas(add, schema).toLocalIterator():
        part = np.frombuffer(row["counts"], np.int64)
        out[row["slice"] * SLICE : row["slice"] * SLICE + len(part)] = np.minimum(part, np.iinfo(kind).max)
    hand_back_memory()
    return out
