"""Add columns to a DataFrame that numpy computes from Arrow batches inside the tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from etalens.llm.storage import hand_back_memory

#: Bytes of a batch that are worked on at once; a larger row stands alone.
SLICE_BYTES = 1 << 22


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``SLICE_BYTES``: Spark counts the rows of a batch, not their size."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
    for k in range(0, batch.num_rows, rows):
        yield batch.slice(k, rows)


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[str],
    made: str,
    make: Callable[[list[pa.Array]], list],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` of ``df`` (all by default) and the columns of the schema ``made``.

    ``make`` gets the arrays of ``inputs`` for a batch of rows and returns one array for each new
    column.  A column of ``df`` that has the name of a new one gives way to it.
    """
    new = T.StructType.fromDDL(made)
    names = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    schema = T.StructType([df.schema[c] for c in kept] + list(new))
    types = [to_arrow_type(f.dataType) for f in new]
    n = len(kept)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            columns = part.columns
            out = [pa.array(x, kind) for x, kind in zip(make(columns[n:]), types)]
            yield pa.RecordBatch.from_arrays(columns[:n] + out, names=schema.names)
        hand_back_memory()

    used = [F.col(f"`{c}`") for c in kept] + [F.col(f"`{c}`").alias(f"__in{k}") for k, c in enumerate(inputs)]
    return df.select(*used).mapInArrow(run, schema)
