"""A naive Bayes classifier that stores its model as DataFrames.

Training is a grouped count and prediction is a join, so the vocabulary can grow with the data
without being collected to the driver. Weights are fixed-point integers, so their sums do not depend
on the order of addition and predictions are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serialis.operators.keyed import skew_join
from serialis.sources.workspace import materialize

# Pseudo-count added to each feature, distributed over the labels in proportion to their priors.
SMOOTHING = 5.0

_WEIGHT_SCALE = 1_000_000


def _log_weight(ratio: Column) -> Column:
    return F.floor(F.log(ratio) * _WEIGHT_SCALE)


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: log ``weights`` per ``feature`` and ``label``, and counts in ``labels``."""

    weights: DataFrame
    labels: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, min_lift: float = 0.0) -> NaiveBayes:
        """Fit a model on rows with the string array columns ``features`` and ``labels``.

        A feature contributes to a label only to the extent that its lift over the label's prior
        exceeds ``min_lift``. A value above 1 suppresses stop words and keeps a model with many
        labels sparse.
        """
        # Append a null feature to every example so the same aggregation yields the label counts.
        features = F.explode(F.array_append("features", F.lit(None))).alias("feature")
        feature_labels = examples.select(features, F.explode("labels").alias("label"))
        counts = materialize(feature_labels.groupBy("feature", "label").count())
        label_counts = counts.where(F.isnull("feature")).select(
            "label", F.col("count").alias("examples")
        )

        prior = F.col("examples") / label_counts.agg(F.sum("examples")).scalar()
        feature_total = F.sum("count").over(Window.partitionBy("feature"))
        baseline = F.greatest(F.lit(SMOOTHING), min_lift * (feature_total + SMOOTHING))
        with_priors = skew_join(
            counts.dropna(), label_counts.withColumn("prior", prior), ["label"]
        )
        weights = with_priors.select(
            "feature",
            "label",
            _log_weight((F.col("count") / F.col("prior") + SMOOTHING) / baseline).alias(
                "weight"
            ),
            _log_weight(F.col("prior")).alias("prior_weight"),
        )
        return cls(weights.where(F.col("weight") > 0), label_counts)

    def _evidence(self, examples: DataFrame, keys: Sequence[str]) -> DataFrame:
        features = examples.select(*keys, F.explode_outer("features").alias("feature"))
        return skew_join(features, self.weights, ["feature"], "left")

    def predict(
        self, examples: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Predict the top-scoring label, or the most frequent one if no feature has a weight."""
        majority_label = self.labels.agg(
            F.min(F.struct(-F.col("examples"), "label"))["label"]
        ).scalar()
        predictions = (
            self._evidence(examples, keys)
            .groupBy(*keys, "label")
            .agg((F.sum("weight") + F.max("prior_weight")).alias("score"))
            .groupBy(*keys)
            .agg(F.max(F.struct("score", "label"))["label"].alias(output_col))
        )
        return predictions.withColumn(
            output_col, F.coalesce(output_col, majority_label)
        )

    def probability(
        self, examples: DataFrame, keys: Sequence[str], label: str, output_col: str
    ) -> DataFrame:
        """Return the probability of ``label`` in a binary model, or 0.5 with no training data."""
        is_label = F.col("label") == label
        totals = [
            F.sum(F.when(condition, F.col("examples")))
            for condition in (is_label, ~is_label)
        ]
        positive_count, negative_count = (
            1 + (total or 0) for total in self.labels.agg(*totals).first()
        )
        signed_weight = F.when(is_label, F.col("weight")).otherwise(-F.col("weight"))
        log_likelihood_ratio = (
            F.coalesce(F.sum(signed_weight), F.lit(0)) / _WEIGHT_SCALE
        )
        posterior = 1 / (
            1 + F.exp(-log_likelihood_ratio - math.log(positive_count / negative_count))
        )
        return (
            self._evidence(examples, keys)
            .groupBy(*keys)
            .agg(posterior.alias(output_col))
        )
