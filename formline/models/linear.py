"""Unregularized logistic regression: the log-odds baseline and a linear model with exact feature attribution."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.config import DEFAULT_CONFIG, TARGETS, FeatureConfig
from formline.features.matrix import NUMERIC_FEATURES, split
from formline.functions.metrics import (
    DEFAULT_THRESHOLD,
    confusion_counts,
    row_metrics,
    sigmoid,
)
from formline.functions.text import finite
from formline.workspace import materialize, map_concurrently


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression model: the log odds of label 1 are the intercept plus a weighted sum of the features."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], weight: str | None = None
    ) -> "LogisticModel":
        """Fit by maximum likelihood on a materialized DataFrame without nulls.

        Constant features get a coefficient of 0, as do all features if the input is empty. For pre-aggregated data,
        ``label`` may be the positive rate among ``weight`` identical rows. Each Newton step runs one aggregation.
        """
        non_constant_exprs = [
            (F.min(name) < F.max(name)).alias(name) for name in features
        ]
        stats = df.agg(F.count("*").alias("row_count"), *non_constant_exprs).first()
        coefficients = dict.fromkeys(features, 0.0)
        if not stats.row_count:
            return cls(0.0, coefficients)
        non_constant_features = [name for name in features if stats[name]]
        estimator = GeneralizedLinearRegression(
            family="binomial", tol=1e-8, maxIter=50, weightCol="weight"
        )
        vector = array_to_vector(
            F.array(*non_constant_features).cast("array<double>")
        ).alias("features")
        model = estimator.fit(
            df.select(
                vector,
                "label",
                (F.col(weight) if weight else F.lit(1.0)).alias("weight"),
            )
        )
        coefficients.update(
            zip(
                non_constant_features,
                model.coefficients.toArray().tolist(),
                strict=True,
            )
        )
        return cls(model.intercept, coefficients)

    def score(self) -> Column:
        """Return a column expression for the probability of label 1."""
        terms = [
            F.col(name) * coefficient for name, coefficient in self.coefficients.items()
        ]
        return sigmoid(sum(terms, F.lit(self.intercept)))


def evaluate_odds_baseline(
    entries_df: DataFrame, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit a model on log odds alone for each target and return its row-level metrics for the test year."""
    odds_df = materialize(
        entries_df.select(
            config.split_name().alias("split_name"),
            finite(F.log("odds")).alias("log_odds"),
            *[
                replace(config, target=target).label().alias(target)
                for target in TARGETS
            ],
        ).dropna(subset="log_odds")
    )

    def evaluate_target(target: str) -> DataFrame:
        # Odds values repeat, so pre-aggregate to one weighted row per value before fitting.
        by_odds = split(odds_df, "train").groupBy("log_odds")
        train_df = materialize(
            by_odds.agg(F.avg(target).alias("label"), F.count("*").alias("rows"))
        )
        model = LogisticModel.fit(train_df, ["log_odds"], weight="rows")
        split_counts = [
            F.count_if(F.col("split_name") == name).alias(f"{name}_rows")
            for name in ("train", "test")
        ]
        test_label = F.when(F.col("split_name") == "test", F.col(target))
        return odds_df.agg(
            *split_counts,
            *confusion_counts(model.score() > DEFAULT_THRESHOLD, test_label),
        ).select(
            F.lit(target).alias("target_name"),
            "train_rows",
            "test_rows",
            F.lit(model.intercept).alias("intercept"),
            F.lit(model.coefficients["log_odds"]).alias("slope"),
            *[metric.alias(name) for name, metric in row_metrics().items()],
        )

    metrics_df = reduce(
        DataFrame.unionByName,
        map_concurrently(entries_df.sparkSession, evaluate_target, TARGETS),
    )
    return metrics_df.withColumnRenamed("f1_score", "f1")


def compute_linear_contributions(
    matrix_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Fit a model on numeric features and summarize each feature's contribution to the log odds on the test set.

    A row's contribution is the coefficient times the feature's deviation from the training mean, which is its exact
    Shapley value. Nulls are imputed with the mean.
    """
    df = materialize(matrix_df.select("split_name", "label", *features))
    means = (
        split(df, "train")
        .agg(*[_imputation_mean(name).alias(name) for name in features])
        .first()
    )
    centered_df = df.withColumns(
        {name: F.coalesce(F.col(name) - means[name], F.lit(0.0)) for name in features}
    )
    model = LogisticModel.fit(split(centered_df, "train"), features)

    def summarize(name: str) -> Column:
        coefficient = model.coefficients[name]
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(means[name]).alias("train_mean"),
            F.lit(coefficient).alias("coefficient"),
            F.avg(coefficient * F.col(name)).alias("mean_contribution"),
            F.avg(F.abs(coefficient * F.col(name))).alias("mean_abs_contribution"),
        )

    return (
        split(centered_df, "test")
        .agg(F.array(*map(summarize, features)).alias("features"))
        .select(F.inline("features"))
    )


def _imputation_mean(name: str) -> Column:
    """Return the column mean, or 0 if there are no non-null values.

    A constant column returns its exact value, avoiding rounding error so that it stays constant after imputation.
    """
    return F.coalesce(
        F.when(F.min(name) == F.max(name), F.min(name).cast("double")),
        F.avg(name),
        F.lit(0.0),
    )
