"""Regression on a few numeric features, refined by per-group effects with shrinkage.

A generalized linear model is fitted to the features. Effects for high-cardinality columns, such as airports or
services, are then fitted sequentially to the residuals. The effects are kept as DataFrames and joined to the input,
so they scale to any number of codes, and a code not seen in training has zero effect.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log

from gateclock.functions.measures import row_count, total, to_long
from gateclock.functions.rows import content_hash
from gateclock.sources.scratch import materialize


@dataclass(frozen=True)
class NumericTarget:
    """A numeric target. Each group's effect is shrunk as if it had `shrinkage` extra rows with zero residual."""

    shrinkage: float
    family = "gaussian"

    def score_of_mean(self, observed: float, num_rows: float) -> float:
        """Return the score of an intercept-only model."""
        return observed / max(num_rows, 1)

    def expected(self, score: Column) -> Column:
        """Return the score as the prediction (identity link)."""
        return score

    def effect(self, observed: Column, expected: Column, num_rows: Column) -> Column:
        """Return a group's score adjustment from its observed and expected totals."""
        return (observed - expected) / (num_rows + self.shrinkage)


@dataclass(frozen=True)
class BinaryTarget:
    """A binary target, scored in log-odds. `shrinkage` is added to each group's positive and negative counts."""

    shrinkage: float
    family = "binomial"

    def score_of_mean(self, observed: float, num_rows: float) -> float:
        """Return the score of an intercept-only model."""
        return math.log((observed + 0.5) / (num_rows - observed + 0.5))

    def expected(self, score: Column) -> Column:
        """Convert a log-odds score to a probability."""
        return 1 / (1 + exp(-score))

    def effect(self, observed: Column, expected: Column, num_rows: Column) -> Column:
        """Return a group's score adjustment from its observed and expected totals."""
        return self._log_odds(observed, num_rows) - self._log_odds(expected, num_rows)

    def _log_odds(self, positives: Column, num_rows: Column) -> Column:
        return log(
            (positives + self.shrinkage) / (num_rows - positives + self.shrinkage)
        )


@dataclass(frozen=True)
class ModelSpec:
    """A model's target type, features and groupings. Features must be non-null and should have low cardinality."""

    outcome: NumericTarget | BinaryTarget
    features: Mapping[str, Column]
    groups: Mapping[str, Sequence[Column | str]]

    def inputs(self) -> dict[str, Column]:
        """Return the feature columns, plus a 64-bit hash key per grouping for null-safe grouping and joins."""
        group_keys = {
            name: content_hash(*columns) for name, columns in self.groups.items()
        }
        return {
            name: feature.cast("double") for name, feature in self.features.items()
        } | group_keys


@dataclass(frozen=True)
class Model:
    """A fitted `ModelSpec`: the linear predictor as a column expression, and an effects table per grouping."""

    design: ModelSpec
    linear: Column
    effects: Mapping[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a non-null `prediction` column."""
        scored = df.withColumns(self.design.inputs()).withColumn("score", self.linear)
        for group_key, effects in self.effects.items():
            scored = _add_effects(scored, group_key, effects)
        return scored.select(
            *df.columns, self.design.outcome.expected(col("score")).alias("prediction")
        )


def _add_effects(scored: DataFrame, group_key: str, effects: DataFrame) -> DataFrame:
    adjusted_score = col("score") + coalesce("effect", lit(0.0))
    return (
        scored.join(effects, group_key, "left")
        .withColumn("score", adjusted_score)
        .drop("effect")
    )


def _fit_linear(aggregated: DataFrame, spec: ModelSpec) -> Column:
    feature_names = list(spec.features)
    num_rows, observed, *variance_flags = aggregated.agg(
        total("rows"),
        total("observed"),
        *(F.min(name) < F.max(name) for name in feature_names)
    ).first()
    varying_features = [
        name
        for name, has_variance in zip(feature_names, variance_flags)
        if has_variance
    ]
    if not varying_features or (
        isinstance(spec.outcome, BinaryTarget) and observed in (0, num_rows)
    ):
        return lit(spec.outcome.score_of_mean(observed, num_rows))

    observations = aggregated.groupBy(*varying_features).agg(
        F.sum("rows").alias("rows"), (F.sum("observed") / F.sum("rows")).alias("label")
    )
    # An L2 penalty equivalent to one row keeps the coefficients finite under collinearity or perfect separation.
    regression = GeneralizedLinearRegression(
        family=spec.outcome.family, weightCol="rows", regParam=1 / num_rows
    )
    model = regression.fit(
        VectorAssembler(inputCols=varying_features, outputCol="features").transform(
            materialize(observations)
        )
    )
    return model.intercept + sum(
        col(name) * float(coef)
        for name, coef in zip(varying_features, model.coefficients)
    )


def fit(train_df: DataFrame, label: Column, spec: ModelSpec) -> Model:
    """Fit a model to a boolean or integer `label`. The training data is scanned once."""
    inputs = spec.inputs()
    aggregated = materialize(
        train_df.groupBy(*(expr.alias(name) for name, expr in inputs.items())).agg(
            row_count().alias("rows"), F.sum(to_long(label)).alias("observed")
        )
    )
    linear_predictor = _fit_linear(aggregated, spec)
    effects = {}
    expected = F.sum(col("rows") * spec.outcome.expected(col("score")))
    effect = spec.outcome.effect(F.sum("observed"), expected, F.sum("rows")).alias(
        "effect"
    )
    aggregated = aggregated.withColumn("score", linear_predictor)
    for previous_key, group_key in zip([None, *spec.groups], spec.groups):
        if previous_key:
            aggregated = materialize(
                _add_effects(aggregated, previous_key, effects[previous_key]).drop(
                    previous_key, *spec.features
                )
            )
        effects[group_key] = materialize(aggregated.groupBy(group_key).agg(effect))
    return Model(spec, linear_predictor, effects)
