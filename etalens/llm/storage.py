"""Intermediate tables in the shared folder of the cluster, and the memory of Python workers."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa
from pyspark.sql import DataFrame

from etalens.sources.files import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return it read back.

    This cuts the lineage: a task that is lost later rereads these rows instead of redoing
    the work behind them.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hand_back_memory() -> None:
    """Return what a task has freed to the system.

    Spark reuses Python workers, and the C library keeps freed memory for the worker's next task,
    which may be one of another stage that needs far less.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
