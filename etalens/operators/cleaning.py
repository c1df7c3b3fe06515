"""Cleaning of the raw order export.

The order of the steps matters and is fixed: the estimate is computed from
the raw drive time before any filling; rows without both times are dropped;
durations outside 5-120 minutes are dropped; only then are the fill values
(medians and modes) fitted, on the rows that are kept.

The fill values are one aggregate row, attached to every row as a scalar
subquery: Spark runs the aggregate once (with map-side partial aggregation)
and inlines the result, so no join, broadcast or driver round trip is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etalens import config
from etalens.functions.expressions import nan_to_null
from etalens.functions.metrics import exact_median
from etalens.operators import features
from etalens.schemas import CLEAN_COLUMNS, COURIER_COLUMNS, DOUBLE_COLUMNS, DRIVE_COLUMN, TIME_COLUMNS

# Text form of an order or delivery time in the export.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# The same, also accepting a 'T' between date and time.
TIME_PATTERN_T = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"

MEDIAN_FILL_COLUMNS = COURIER_COLUMNS + (DRIVE_COLUMN,)
MODE_FILL_COLUMNS = ("market_id", "order_protocol")
IMPUTED_COLUMNS = MEDIAN_FILL_COLUMNS + MODE_FILL_COLUMNS


def parse_time_text(text, pattern: str = TIME_PATTERN):
    """Timestamp without zone from ``yyyy-MM-dd HH:mm:ss`` text; NULL when it is not a valid time.

    The pattern check keeps the parse strict (no date-only or partial forms),
    and the cast rejects impossible dates such as 2015-02-30.  Neither depends
    on the session time zone or the ANSI setting.
    """
    return F.when(text.rlike(pattern), text.try_cast(T.TimestampNTZType()))


def parse_timestamps(
    df: DataFrame,
    cols: Sequence[str] = TIME_COLUMNS,
    strict: bool = True,
    pattern: str = TIME_PATTERN,
) -> DataFrame:
    """Parse text time columns into ``timestamp_ntz``.

    Missing stays missing.  When ``strict``, any non-null text that is not a
    valid time fails the job; otherwise it becomes NULL.  Columns that are
    already timestamps are left as they are.
    """
    out = df
    for c in cols:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.TimestampNTZType):
            continue
        if isinstance(dtype, T.TimestampType):
            out = out.withColumn(c, F.col(c).cast(T.TimestampNTZType()))
            continue
        text = F.col(c)
        parsed = parse_time_text(text, pattern)
        if strict:
            # The parsed value is referenced once: a NULL parse of non-null text raises.
            parsed = F.coalesce(
                parsed,
                F.when(text.isNotNull(), F.raise_error(F.concat(F.lit(f"{c} is not a valid time: "), text))),
            )
        out = out.withColumn(c, parsed)
    return out


def prepare_raw(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Typed times, NaN as missing, and the two duration columns that cleaning filters on."""
    df = parse_timestamps(raw, strict=strict)
    for c in DOUBLE_COLUMNS:
        df = df.withColumn(c, nan_to_null(c))
    return df.transform(features.actual_duration).transform(features.estimated_duration)


def drop_missing_timestamps(df: DataFrame) -> DataFrame:
    """Drop rows missing either time."""
    return df.dropna(subset=list(TIME_COLUMNS))


def filter_duration(
    df: DataFrame,
    lo: float = config.MIN_DURATION_MIN,
    hi: float = config.MAX_DURATION_MIN,
    col: str = "actual_duration_mins",
) -> DataFrame:
    """Keep durations from ``lo`` to ``hi`` minutes, both ends included."""
    return df.filter(F.col(col).between(lo, hi))


def kept_rows(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Raw rows that survive cleaning, before filling: both times present, duration 5-120 minutes.

    The duration filter alone drops rows missing a time too (their duration
    is NULL), so the parsed times are referenced by one predicate only.
    """
    return prepare_raw(raw, strict).transform(filter_duration)


def fill_values(kept: DataFrame) -> DataFrame:
    """One row: exact medians of the courier, load and drive columns, and modes of market and channel.

    A mode tie goes to the smallest value; an all-null column gives NULL.
    """
    return kept.agg(
        *[exact_median(c).alias(c) for c in MEDIAN_FILL_COLUMNS],
        *[F.mode(c, True).alias(c) for c in MODE_FILL_COLUMNS],
    )


def impute(kept: DataFrame, fills: DataFrame | None = None) -> DataFrame:
    """Fill missing values with the statistics of ``fills`` (by default fitted on ``kept``)."""
    fills = fill_values(kept) if fills is None else fills
    stats = fills.select(F.struct(*IMPUTED_COLUMNS).alias("s")).scalar()
    # Attached once as a column: one scalar subquery in the plan, not one per filled column.
    out = kept.withColumn("__fills", stats)
    for c in IMPUTED_COLUMNS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"__fills.{c}")))
    return out.drop("__fills")


def fill_category(
    df: DataFrame,
    sentinel: str = config.CATEGORY_SENTINEL,
    fill: str = config.CATEGORY_FILL,
    col: str = "store_primary_category",
) -> DataFrame:
    """A missing category, or exactly the sentinel text, becomes ``fill``; other text is kept as is."""
    c = F.col(col)
    return df.withColumn(col, F.when(c.isNull() | (c == F.lit(sentinel)), F.lit(fill)).otherwise(c))


def add_features(filled: DataFrame) -> DataFrame:
    """Calendar, peak, utilisation, error and band columns of filled rows, in output order."""
    return (
        filled.transform(features.calendar_features)
        .transform(features.peak_flag)
        .transform(features.utilization_smoothed)
        .transform(features.eta_error)
        .transform(features.order_value_band)
        .transform(features.order_load_band)
        .select(*CLEAN_COLUMNS)
    )


def clean_deliveries(raw: DataFrame, strict: bool = True) -> DataFrame:
    """The cleaned 28-column delivery table from rows with the raw export's columns.

    Steps: parse both times (strictly), compute the actual duration and the
    platform estimate, drop rows missing a time, drop durations outside 5-120
    minutes, fill courier, load and drive columns with their medians and
    market and channel with their modes (fitted on the kept rows), replace a
    missing or 'NA' category, then derive the calendar, peak, utilisation,
    error and band columns.  Repeated rows are kept.
    """
    kept = kept_rows(raw, strict)
    return impute(kept).transform(fill_category).transform(add_features)


def cleaning_funnel(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Rows in, dropped for a missing time, dropped as duration outliers, and rows out (one row)."""
    df = prepare_raw(raw, strict)
    missing = F.col("created_at").isNull() | F.col("actual_delivery_time").isNull()
    in_range = F.col("actual_duration_mins").between(config.MIN_DURATION_MIN, config.MAX_DURATION_MIN)
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(missing).alias("dropped_missing_time"),
        F.count_if(~missing & ~in_range).alias("dropped_outlier"),
        F.count_if(~missing & in_range).alias("rows_out"),
    )


def imputation_report(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Fill value, values filled and nulls left for each imputed column (one row per column).

    All statistics come from one aggregate pass over the kept rows.
    """
    kept = kept_rows(raw, strict)
    aggs = []
    for c in IMPUTED_COLUMNS:
        stat = exact_median(c) if c in MEDIAN_FILL_COLUMNS else F.mode(c, True)
        aggs += [stat.cast("double").alias(f"{c}__fill"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    stats = kept.agg(*aggs)
    entries = []
    for c in IMPUTED_COLUMNS:
        fill = F.col(f"{c}__fill")
        nulls = F.col(f"{c}__nulls")
        method = "median" if c in MEDIAN_FILL_COLUMNS else "mode"
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(method).alias("method"),
                fill.alias("fill_value"),
                F.when(fill.isNotNull(), nulls).otherwise(F.lit(0)).cast("bigint").alias("filled"),
                F.when(fill.isNotNull(), F.lit(0)).otherwise(nulls).cast("bigint").alias("nulls_after"),
            )
        )
    return stats.select(F.inline(F.array(*entries)))
