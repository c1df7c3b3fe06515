"""Reading the order tables and CSV exports, writing CSV datasets, and run folders.

CSV is read with an explicit schema (never inferred): a numeric column that
holds the text ``NA`` would otherwise be inferred as a string, and casting
``'1.0'`` straight to an integer fails.  Integer columns are therefore read
as doubles and cast, which accepts both ``3`` and ``3.0``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etalens.functions.expressions import nan_to_null

# How times are written to CSV; microseconds are kept.
CSV_TIME_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# How a missing value is written, so that an empty text stays a text.
CSV_NULL = "\\N"
# Rows of a written file: values may hold line breaks, so each file is read by one task.
CSV_ROWS_PER_FILE = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_values: Sequence[str] = ("", "NA"),
) -> DataFrame:
    """Read a CSV export with a header into ``schema``, whose columns stand in file order.

    A field that is one of ``null_values``, quoted or not, is missing in every column, and so is
    NaN.  Other text stays as it is, line breaks included.  Integer columns go through double, so
    '3.0' reads as 3.  A value that does not fit its column fails the job.  One task reads a file
    from beginning to end, as only that tells quoted line breaks from others, so a large
    export should come in several files.
    """
    whole, numbers = (T.IntegerType, T.LongType), (T.IntegerType, T.LongType, T.DoubleType)

    def parsed(field: T.StructField) -> Column:
        text = F.when(~F.col(field.name).isin(*null_values), F.col(field.name))
        return text.cast("double" if isinstance(field.dataType, whole) else field.dataType)

    def typed(field: T.StructField) -> Column:
        value = F.col(field.name)
        return nan_to_null(value).cast(field.dataType) if isinstance(field.dataType, numbers) else value

    texts = (
        spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .csv(path)
    )
    # Parsing is a step of its own: the NaN test uses its value twice, and would parse each number again.
    values = texts.select(*[parsed(f).alias(f.name) for f in schema.fields])
    return values.select(*[typed(f).alias(f.name) for f in schema.fields])


def csv_sink(df: DataFrame, path: str, rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Overwrite ``path`` with a CSV dataset of ``df``: header, RFC 4180 quoting, files of bounded size.

    Spaces around values are kept: a category such as ' pizza ' is data, and
    Spark's CSV writer would trim it by default.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("nullValue", CSV_NULL)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CSV_TIME_WRITE_FORMAT)
        .csv(path)
    )


def read_csv_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a dataset written by :func:`csv_sink` into ``schema``; values may hold line breaks.

    No time format is given: Spark reads the times that :func:`csv_sink` writes without one, at
    less cost than by a pattern.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", CSV_NULL)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs: the session's checkpoint directory."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/etalens-runs/{job}-{uuid.uuid4().hex[:12]}"
