"""Predict which keys will have their Type 1 columns overwritten by the next run.

Uses a hierarchical credibility model (Bühlmann 1967, Jewell 1975): each key's overwrite rate is shrunk towards
its group's rate, and each group's rate towards the overall rate. The amount of shrinkage is estimated from the
variance of the true rates at each level. Fitting takes two aggregations and no iteration.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    isnotnull,
    lead,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rowtrail.functions.compare import row_changed
from rowtrail.functions.times import timestamp_literal
from rowtrail.operators.skew import join_lookup
from rowtrail.specs import DimensionSpec, select_fields

# Bounds on the prior weight, in observed runs, for data with no variance within units or none between them.
_LEAST_WEIGHT, _GREATEST_WEIGHT = 0.5, 1000.0


def compute_overwrite_stats(
    states: DataFrame,
    run_time_col: str,
    run_times: Sequence[datetime],
    spec: DimensionSpec,
    group_col: str,
) -> DataFrame:
    """Count ``trials`` (pairs of consecutive validated source states) and ``overwrites`` per key and group.

    Each trial is attributed to the key's group in the earlier state. ``is_current`` flags the key and group
    combinations present in the latest state.
    """
    indexed_df = states.withColumn(
        "_state",
        array_position(array(*map(timestamp_literal, run_times)), col(run_time_col)),
    )
    current_state = struct("_state", *spec.type1)
    pairs_df = indexed_df.withColumn(
        "_next",
        lead(current_state).over(Window.partitionBy(*spec.key).orderBy("_state")),
    )
    is_trial = col("_next._state") == col("_state") + 1
    is_overwritten = row_changed(
        current_state, col("_next"), select_fields(states.schema, spec.type1)
    )
    return pairs_df.groupBy(*spec.key, group_col).agg(
        count_if(is_trial).alias("trials"),
        count_if(is_trial & is_overwritten).alias("overwrites"),
        (F.max("_state") == len(run_times)).alias("is_current"),
    )


@dataclass(frozen=True)
class OverwriteModel:
    """Credibility model with an overall overwrite rate and group and key prior weights, measured in trials."""

    group: str
    overall_rate: float
    group_prior_weight: float
    key_prior_weight: float

    @classmethod
    def fit(cls, stats: DataFrame, group_col: str) -> OverwriteModel:
        """Estimate the parameters from the output of ``compute_overwrite_stats`` by the method of moments."""
        moments_df = _estimate_moments(stats, "key").union(
            _estimate_moments(_compute_group_totals(stats, group_col), "group")
        )
        moments = {row["level"]: row for row in moments_df.fillna(0.0).collect()}
        rate = moments["key"]["mean"]
        key_mean_sq = moments["key"]["square"]
        group_mean_sq = moments["group"]["square"]
        return cls(
            group_col,
            rate,
            _estimate_prior_weight(rate, group_mean_sq, rate**2),
            _estimate_prior_weight(rate, key_mean_sq, group_mean_sq),
        )

    def predict(self, stats: DataFrame, key: Sequence[str]) -> DataFrame:
        """Predict the ``probability`` of an overwrite in the next run for each key in the latest state."""
        totals_df = _compute_group_totals(stats, self.group).toDF(
            self.group, "group_trials", "group_overwrites"
        )
        key_trials = col("trials")
        key_overwrites = col("overwrites")
        group_rate = _smoothed_rate(
            zeroifnull(col("group_overwrites") - key_overwrites),
            zeroifnull(col("group_trials") - key_trials),
            lit(self.overall_rate),
            self.group_prior_weight,
        )
        probability = _smoothed_rate(
            key_overwrites, key_trials, group_rate, self.key_prior_weight
        )
        current_df = join_lookup(stats.filter("is_current"), totals_df, [self.group])
        return current_df.select(*key, probability.alias("probability"))


def _compute_group_totals(stats: DataFrame, group_col: str) -> DataFrame:
    totals = [F.sum(name).alias(name) for name in ("trials", "overwrites")]
    return stats.filter(isnotnull(group_col)).groupBy(group_col).agg(*totals)


def _estimate_moments(stats: DataFrame, level: str) -> DataFrame:
    """Estimate the mean and mean square of the true overwrite rates across units (keys or groups).

    The mean square is estimated as the probability that two distinct trials of one unit are both overwrites.
    """
    trials = col("trials").cast("double")
    overwrites = col("overwrites").cast("double")
    weighted_rate_sq = try_divide(overwrites * (overwrites - 1), trials - 1)
    return stats.agg(
        lit(level).alias("level"),
        try_divide(F.sum(overwrites), F.sum(trials)).alias("mean"),
        try_divide(F.sum(weighted_rate_sq), F.sum(when(trials > 1, trials))).alias(
            "square"
        ),
    )


def _estimate_prior_weight(mean: float, mean_sq: float, parent_mean_sq: float) -> float:
    """Estimate the prior weight, in trials, as the ratio of within-unit variance to between-unit variance."""
    between_variance = mean_sq - parent_mean_sq
    if between_variance <= 0:
        return _GREATEST_WEIGHT
    return min(
        max((mean - mean_sq) / between_variance, _LEAST_WEIGHT), _GREATEST_WEIGHT
    )


def _smoothed_rate(
    overwrites: Column, trials: Column, prior: Column, weight: float
) -> Column:
    return (overwrites + prior * weight) / (trials + weight)
