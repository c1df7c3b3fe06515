"""Column-level building blocks: scalar expressions and aggregate metrics."""

from etalens.functions.expressions import (
    clip,
    decode,
    key_normal,
    label_order,
    minutes_between,
    nan_to_null,
    range_band,
    right_closed_band,
    round_half_away,
    stored_weekday_order,
    threshold_band,
    weekday_index,
    weekday_name,
)
from etalens.functions.metrics import (
    breach,
    exact_median,
    mae,
    mape_pct,
    on_time,
    pearson,
    rate_pct,
    rate_within_pct,
)

__all__ = [
    "breach",
    "clip",
    "decode",
    "exact_median",
    "key_normal",
    "label_order",
    "mae",
    "mape_pct",
    "minutes_between",
    "nan_to_null",
    "on_time",
    "pearson",
    "range_band",
    "rate_pct",
    "rate_within_pct",
    "right_closed_band",
    "round_half_away",
    "stored_weekday_order",
    "threshold_band",
    "weekday_index",
    "weekday_name",
]
