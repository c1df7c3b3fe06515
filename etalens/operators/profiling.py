"""Profiling and data-quality reports.

Each report is one aggregate pass (describe_numeric adds one for its
quartiles): per-column statistics are computed side by side in one ``agg``
and then turned into one row per column with ``inline``, so a 16-column
profile costs one scan, not sixteen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalens.functions.expressions import minutes_between, round_half_away
from etalens.operators.cleaning import parse_timestamps
from etalens.operators.quantiles import exact_quantiles
from etalens.schemas import NUMERIC_PROFILE_COLUMNS, type_name

QUARTILES = (0.25, 0.5, 0.75)


def table_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column, its position, name, type and non-null count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(df.columns)]
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(type_name(f.dataType)).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col("__rows").alias("total_rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return stats.select(F.inline(F.array(*entries)))


def describe_numeric(df: DataFrame, cols: Sequence[str] = NUMERIC_PROFILE_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column, 2 dp.

    Nulls are skipped; a column with fewer than two values has a NULL std.
    The moments are one aggregate pass; the quartiles come from
    :func:`etalens.operators.quantiles.exact_quantiles`, which never gathers a
    column's distinct values in one task (an id-like column such as store_id
    has as many as there are stores).
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    stats = df.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                round_half_away(F.col(f"mean{i}"), 2).alias("mean"),
                round_half_away(F.col(f"std{i}"), 2).alias("std"),
                round_half_away(F.col(f"min{i}"), 2).alias("min"),
                round_half_away(F.col(f"max{i}"), 2).alias("max"),
            )
        )
    moments = stats.select(F.inline(F.array(*entries)))
    quartiles = (
        exact_quantiles(df, cols, QUARTILES)
        .groupBy("column_name")
        .agg(*[F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(name) for p, name in zip(QUARTILES, ("p25", "p50", "p75"))])
    )
    return moments.join(F.broadcast(quartiles), "column_name", "left").select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        *[round_half_away(F.col(n), 2).alias(n) for n in ("p25", "p50", "p75")],
        "max",
    )


def _missing_counts(df: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(df.columns)]
    stats = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__m{i}").alias("missing"),
            (F.try_divide(F.col(f"__m{i}").cast("double"), F.col("__rows")) * F.lit(100.0)).alias(
                "missing_pct"
            ),
        )
        for i, c in enumerate(df.columns)
    ]
    return stats.select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing count and percent of all rows (2 dp) for every column; only true NULLs count."""
    return _missing_counts(df).withColumn("missing_pct", round_half_away("missing_pct", 2))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with any missing value, most incomplete first, percent unrounded."""
    return (
        _missing_counts(df)
        .filter(F.col("missing") > 0)
        .orderBy(F.col("missing_pct").desc(), F.col("column_name").asc())
    )


def top_value_counts(df: DataFrame, col: str = "store_primary_category", k: int = 12) -> DataFrame:
    """The ``k`` commonest non-null values of ``col`` with their row counts, ties by value."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("orders").desc(), F.col(col).asc())
        .limit(k)
    )


def counts_by_key(df: DataFrame, col: str = "market_id") -> DataFrame:
    """Rows per non-null value of ``col``, in key order."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(col)
    )


def date_range(raw: DataFrame, col: str = "created_at") -> DataFrame:
    """First and last order time (times parsed strictly from text)."""
    df = parse_timestamps(raw, cols=[col])
    return df.agg(F.min(col).alias("first_order"), F.max(col).alias("last_order"))


def duration_range(raw: DataFrame) -> DataFrame:
    """Min (1 dp), max (0 dp) and exact median (1 dp) of the duration, outliers included."""
    df = parse_timestamps(raw).select(
        minutes_between("created_at", "actual_delivery_time").alias("d")
    )
    df = df.filter(F.col("d").isNotNull())
    return df.agg(
        round_half_away(F.min("d"), 1).alias("min_mins"),
        round_half_away(F.max("d"), 0).alias("max_mins"),
        round_half_away(F.percentile("d", 0.5), 1).alias("median_mins"),
    )


def negative_duration_check(clean: DataFrame) -> DataFrame:
    """Row counts by the truth of ``actual_duration_mins < 0``."""
    return clean.groupBy((F.col("actual_duration_mins") < 0).alias("is_negative")).agg(
        F.count(F.lit(1)).alias("orders")
    )
