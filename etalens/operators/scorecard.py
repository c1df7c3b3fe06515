"""What-if scoring of a candidate ETA rule, and its before/after scorecard.

The candidate rule is ``estimate x 2.8 + bias + sd x z`` clipped to 5-120
minutes, with (bias, sd) depending on the chronological phase (the first 60%
of orders are "before", the rest "after").  The noise z is a standard normal
derived from the row's id, so a score does not change with partitioning or
re-execution, unlike a seeded generator drawn in row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalens import config
from etalens.functions.expressions import clip, key_normal, label_order, round_half_away
from etalens.operators.kpis import kpi_summary
from etalens.operators.ranking import rank_of_chronological_ids, split_fraction

#: What scoring and the scorecard read of an order, beside its id.
SCORED_COLUMNS = ("estimated_total_mins", "actual_duration_mins", "is_peak")


def score_eta_model(
    clean_ids: DataFrame,
    params: config.EtaModelParams = config.EtaModelParams(),
) -> DataFrame:
    """Cleaned rows with id, plus ``phase``, ``eta_model`` and ``model_error`` = actual - eta_model.

    ``clean_ids`` carries the chronological ids of :func:`etalens.operators.ranking.assign_ids`.
    """
    ranked = rank_of_chronological_ids(clean_ids)
    phased = split_fraction(ranked, params.split_fraction)
    before = F.col("phase") == F.lit(config.FRACTION_PHASES[0])
    bias = F.when(before, F.lit(params.before_bias)).otherwise(F.lit(params.after_bias))
    sd = F.when(before, F.lit(params.before_sd)).otherwise(F.lit(params.after_sd))
    raw_model = F.col("estimated_total_mins") * F.lit(params.scale) + bias + sd * key_normal("id", params.seed)
    return (
        phased.withColumn("eta_model", clip(raw_model, params.clip_lo, params.clip_hi))
        .withColumn("model_error", F.col("actual_duration_mins") - F.col("eta_model"))
        .drop("rn", "total")
    )


def kpi_scorecard(scored: DataFrame) -> DataFrame:
    """Per phase, before first: orders, MAE, MAPE, on-time, breach and peak on-time of the model, 1 dp."""
    return (
        kpi_summary(scored, by=["phase"], error_col="model_error", digits=1)
        .orderBy(label_order("phase", config.FRACTION_PHASES))
    )


def kpi_improvement(scorecard: DataFrame) -> DataFrame:
    """Change from the before phase to the after phase, from the rounded scorecard values.

    mae_reduction_pct = (1 - after / before) x 100 (0 dp); the other columns
    are point changes, after - before (1 dp).  NULL where a side is missing
    or the before MAE is 0.
    """
    before, after = config.FRACTION_PHASES

    def side(phase: str, col: str):
        return F.max(F.when(F.col("phase") == F.lit(phase), F.col(col)))

    sides = scorecard.agg(
        *[side(p, c).alias(f"{tag}_{c}") for p, tag in ((before, "b"), (after, "a"))
          for c in ("mae", "mape", "on_time_pct", "breach_pct", "peak_on_time_pct")]
    )
    reduction = (F.lit(1.0) - F.try_divide(F.col("a_mae"), F.nullif(F.col("b_mae"), F.lit(0.0)))) * F.lit(100.0)
    return sides.select(
        round_half_away(reduction, 0).alias("mae_reduction_pct"),
        round_half_away(F.col("a_mape") - F.col("b_mape"), 1).alias("mape_change"),
        round_half_away(F.col("a_on_time_pct") - F.col("b_on_time_pct"), 1).alias("on_time_change"),
        round_half_away(F.col("a_breach_pct") - F.col("b_breach_pct"), 1).alias("breach_change"),
        round_half_away(F.col("a_peak_on_time_pct") - F.col("b_peak_on_time_pct"), 1).alias(
            "peak_on_time_change"
        ),
    )
