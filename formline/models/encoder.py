"""Encode features as a numeric array for tree models."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.features.categories import (
    Dictionary,
    unpivot_categories,
    missing_value_sentinels,
)
from formline.functions.text import finite
from formline.sources import files
from formline.workspace import materialize

# Pseudo-count that shrinks each category's positive rate towards the global rate.
SMOOTHING_ROWS = 20

_NUM_FOLDS = 5


@dataclass(frozen=True)
class FeatureEncoder:
    """Target-encodes categorical features and imputes missing numbers with a sentinel below all observed values.

    Target encoding suits high-cardinality features such as the jockey, which have too many categories for categorical
    splits and gain more as the data grows. The rates stay in a distributed table rather than on one machine. Training
    rows use out-of-fold rates, with folds assigned by race, to prevent target leakage.

    Attributes:
        floors: the sentinel that replaces nulls in each numeric feature.
        base_rate: the mean training label, also used for unseen categories.
        rates: for each category, an array of its out-of-fold rates followed by its rate over all folds.
    """

    features: Sequence[str]
    floors: Mapping[str, float]
    base_rate: float
    rates: Dictionary

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "FeatureEncoder":
        """Fit on a DataFrame with ``race_id``, ``label`` and the features. String columns are categorical."""
        dtypes = dict(train_df.dtypes)
        numeric_cols = [name for name in features if dtypes[name] != "string"]
        sentinels, base_rate = train_df.agg(
            missing_value_sentinels(numeric_cols), F.avg("label")
        ).first()

        def out_of_fold_rate(fold: int) -> Column:
            is_out_of_fold = F.col("fold") != fold
            positives = F.count_if(is_out_of_fold & (F.col("label") == 1))
            return (positives + SMOOTHING_ROWS * base_rate) / (
                F.count_if(is_out_of_fold) + SMOOTHING_ROWS
            )

        categorical_cols = [name for name in features if name not in numeric_cols]
        long_df = unpivot_categories(
            train_df.withColumn("fold", _assign_fold()),
            ["fold", "label"],
            categorical_cols,
        )
        rates_df = long_df.groupBy("feature", "category").agg(
            F.array(*map(out_of_fold_rate, range(_NUM_FOLDS + 1))).alias("value")
        )
        return cls(
            tuple(features),
            sentinels.asDict(),
            base_rate,
            Dictionary.measured(materialize(rates_df)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load an encoder written by ``save``."""
        settings = json.loads(files.read_text(spark, f"{path}/encoder.json"))
        return cls(
            **settings, rates=Dictionary.measured(spark.read.parquet(f"{path}/rates"))
        )

    def save(self, path: str) -> None:
        """Save the encoder to a new directory."""
        self.rates.table.write.parquet(f"{path}/rates")
        settings = {
            "features": self.features,
            "floors": self.floors,
            "base_rate": self.base_rate,
        }
        files.write_text(
            self.rates.table.sparkSession, f"{path}/encoder.json", json.dumps(settings)
        )

    def narrowed_to(self, features: Sequence[str]) -> "FeatureEncoder":
        """Return an encoder for a subset of the features. Each is encoded independently, so no refit is needed."""
        sentinels = {
            name: self.floors[name] for name in features if name in self.floors
        }
        rates = replace(
            self.rates, table=self.rates.table.where(F.col("feature").isin(*features))
        )
        return replace(self, features=tuple(features), floors=sentinels, rates=rates)

    def encode(self, df: DataFrame, *, for_training: bool = False) -> DataFrame:
        """Add ``encoded``, one value per feature. Set ``for_training`` on training data to use out-of-fold rates."""
        rate_index = _assign_fold() if for_training else F.lit(_NUM_FOLDS)

        def encode_feature(name: str) -> Column:
            if name in self.floors:
                return F.coalesce(
                    finite(F.col(name).cast("double")), F.lit(self.floors[name])
                )
            return F.coalesce(F.get(f"{name}_value", rate_index), F.lit(self.base_rate))

        with_rates_df = self.rates.attach(
            df, [name for name in self.features if name not in self.floors]
        )
        return with_rates_df.select(
            *df.columns, F.array(*map(encode_feature, self.features)).alias("encoded")
        )


def _assign_fold() -> Column:
    return F.pmod(F.xxhash64("race_id"), F.lit(_NUM_FOLDS)).cast("int")
