"""Gradient-boosted tree classifier and its feature preprocessing."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.features.matrix import MODEL_FEATURES
from formline.functions.metrics import DEFAULT_THRESHOLD, sigmoid
from formline.functions.text import finite
from formline.models.encoder import FeatureEncoder
from formline.models.learner import BlockLearner
from formline.models.nodes import Tree, read_trees
from formline.operators.checks import InputError, require_columns
from formline.operators.splits import DEFAULT_SEED
from formline.sources.tables import create_local_dataframe
from formline.workspace import materialize, scratch_path, get_shared_folder

# Each tree level is a Spark job, so partitions should be large enough to amortize task startup but still fit in cache.
_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 500_000

# The learner caches about 26 bytes per row (double while updating margins) and scans the cache at every tree level.
# Concurrent fits that exceed cluster memory evict each other's rows to disk.
CACHED_ROWS_SETTING = "spark.formline.cachedRowsPerCore"
DEFAULT_CACHED_ROWS = 10_000_000

_active_fit_row_counts: list[int] = []
_fit_ended = threading.Condition()

# All trees built since the last checkpoint are serialized with every task, which is slow for deep trees.
_CHECKPOINT_AFTER_LEAVES = 2048
_MAX_CHECKPOINT_INTERVAL = 10

# In ``pyspark.ml``, the tree outputs sum to half the log odds.
_MARGIN_SCALE = 2


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults define the base model. ``pyspark.ml`` has no leaf regularization."""

    learning_rate: float = 0.1
    tree_depth: int = 3
    iterations: int = 100
    seed: int = DEFAULT_SEED

    def learner(self) -> BlockLearner:
        """Build the estimator. Tree size is limited only by the maximum depth."""
        return BlockLearner(
            weightCol="weight",
            stepSize=self.learning_rate,
            maxDepth=self.tree_depth,
            maxIter=self.iterations,
            seed=self.seed,
            checkpointInterval=min(
                max(_CHECKPOINT_AFTER_LEAVES >> self.tree_depth, 1),
                _MAX_CHECKPOINT_INTERVAL,
            ),
        )


BASE_SETTINGS = BoostingSettings()

# Learning rate, depth and iteration count from a previous hyperparameter search.
TUNED_SETTINGS = BoostingSettings(
    learning_rate=0.1817321323824161, tree_depth=10, iterations=688
)


@dataclass(frozen=True)
class BoostedModel:
    """A fitted feature encoder and the tree ensemble trained on its output."""

    encoder: FeatureEncoder
    trees: GBTClassificationModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedModel":
        """Load a model written by ``save``."""
        return cls(
            FeatureEncoder.load(spark, path),
            GBTClassificationModel.load(f"{path}/trees"),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.encoder.save(path)
        self.trees.save(f"{path}/trees")

    @property
    def features(self) -> Sequence[str]:
        """The feature names, in the order of ``encoded``."""
        return self.encoder.features

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``encoded`` feature array column."""
        require_columns(df, self.features, "the rows to score")
        return self.encoder.encode(df)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, the class at the default threshold."""
        scored_df = self.with_margin(self.encode(df)).select(
            *df.columns, sigmoid(F.col("margin")).alias("score")
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") > DEFAULT_THRESHOLD).cast("int")
        )

    def with_margin(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, the log odds of label 1, to encoded rows."""
        margin = _MARGIN_SCALE * vector_to_array("rawPrediction")[1]
        return self.trees.transform(_with_feature_vector(df)).select(
            *df.columns, margin.alias("margin")
        )

    def with_leaves(self, df: DataFrame) -> DataFrame:
        """Add ``leaves``, the row's leaf index in each tree, to encoded rows."""
        leaves_df = self.trees.transform(
            _with_feature_vector(df), {self.trees.leafCol: "leaves"}
        )
        return leaves_df.select(
            *df.columns, vector_to_array("leaves").cast("array<int>").alias("leaves")
        )

    @cached_property
    def node_arrays(self) -> list[Tree]:
        """The nodes of each tree, with leaves ordered to match the indices from ``with_leaves``."""
        spark = self.encoder.rates.table.sparkSession
        with scratch_path(spark) as path:
            self.trees.save(path)
        weights = [_MARGIN_SCALE * weight for weight in self.trees.treeWeights]
        return read_trees(spark.read.parquet(f"{path}/data"), weights)

    def importance_shares(self) -> dict[str, float]:
        """Return each feature's importance as a percentage of total split gain."""
        return dict(
            zip(
                self.features,
                (100 * self.trees.featureImportances.toArray()).tolist(),
                strict=True,
            )
        )

    def importances(self) -> DataFrame:
        """Return the feature importances as a ranked DataFrame."""
        ranked = sorted(
            self.importance_shares().items(), key=lambda item: (-item[1], item[0])
        )
        rows = [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
        spark = self.encoder.rates.table.sparkSession
        return create_local_dataframe(
            spark, rows, "feature string, importance double, feature_rank int"
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data that can be reused to fit multiple models."""

    encoder: FeatureEncoder
    rows: DataFrame
    row_count: int
    is_laid_out: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        weight: str | None = None,
    ) -> "TrainingSet":
        """Build a training set from a materialized feature matrix.

        If a ``weight`` column is given, rows without a finite, positive weight are dropped.
        """
        require_columns(
            df, ["entry_id", "race_id", "label", *features], "the training rows"
        )
        weighted_df = df.withColumn(
            "weight", finite(F.col(weight)) if weight else F.lit(1.0)
        ).where("weight > 0")
        row_count = weighted_df.count()
        if not row_count:
            raise InputError(
                "there are no training rows: no usable entry is dated before the test year"
            )
        encoder = FeatureEncoder.fit(weighted_df, features)
        encoded_df = encoder.encode(weighted_df, for_training=True).select(
            "entry_id", "label", "weight", "encoded"
        )
        return cls(encoder, encoded_df, row_count)

    def narrowed_to(self, features: Sequence[str]) -> "TrainingSet":
        """Return a copy with only the given features, in the given order. Call this before ``for_many_fits``."""
        encoded = F.array(
            *[F.col("encoded")[self.encoder.features.index(name)] for name in features]
        )
        return replace(
            self,
            encoder=self.encoder.narrowed_to(features),
            rows=self.rows.withColumn("encoded", encoded),
        )

    def fit(self, settings: BoostingSettings = BASE_SETTINGS) -> BoostedModel:
        """Train a model, blocking until fits in other threads leave enough cache capacity."""
        # Boosting checkpoints its residuals to the shared directory to truncate the lineage.
        get_shared_folder(self.rows.sparkSession)
        with (
            _reserve_cache_capacity(self.rows.sparkSession, self.row_count),
            self._learner_input() as train_df,
        ):
            return BoostedModel(self.encoder, settings.learner().fit(train_df))

    @property
    def can_resume(self) -> bool:
        """Whether training can warm-start from an earlier fit. Single-partition data is always refit from scratch."""
        return self.row_count > _MIN_ROWS_PER_TASK

    @contextmanager
    def growing(
        self, settings: BoostingSettings
    ) -> Iterator[Callable[[int], BoostedModel]]:
        """Yield a function that returns a model trained with these settings for a given number of rounds."""
        if not self.can_resume:
            yield lambda num_rounds: self.fit(replace(settings, iterations=num_rounds))
            return
        get_shared_folder(self.rows.sparkSession)
        with (
            _reserve_cache_capacity(self.rows.sparkSession, self.row_count),
            self._learner_input() as train_df,
            settings.learner().resumable(train_df) as fit_rounds,
        ):
            yield lambda num_rounds: BoostedModel(self.encoder, fit_rounds(num_rounds))

    @contextmanager
    def for_many_fits(self) -> Iterator["TrainingSet"]:
        """Yield a cached copy that is encoded, partitioned and sorted only once.

        Lost cache blocks are recomputed from a materialized table.
        """
        cached_df = replace(self, rows=materialize(self.rows))._laid_out().persist()
        try:
            yield replace(self, rows=cached_df, is_laid_out=True)
        finally:
            cached_df.unpersist()

    @contextmanager
    def _learner_input(self) -> Iterator[DataFrame]:
        """Yield the partitioned, sorted rows, persisted to disk so they do not compete with the learner's cache.

        The learner plans its input twice and scans it three times, which would repeat the encoding, shuffle and sort.
        """
        if self.is_laid_out:
            yield self.rows
            return
        persisted_df = self._laid_out().persist(StorageLevel.DISK_ONLY)
        try:
            yield persisted_df
        finally:
            persisted_df.unpersist()

    def _laid_out(self) -> DataFrame:
        """Repartition and sort by ``entry_id`` so that the model does not depend on the input partitioning."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        df = self.rows.repartition(
            task_count(self.row_count, cores), "entry_id"
        ).sortWithinPartitions("entry_id")
        return _with_feature_vector(df).select("label", "weight", "features")


def task_count(row_count: int, cores: int) -> int:
    """Return the partition count for a fit, favoring full task waves since each tree level waits for its last wave."""
    waves = math.ceil(row_count / (cores * _MAX_ROWS_PER_TASK))
    return min(waves * cores, math.ceil(row_count / _MIN_ROWS_PER_TASK))


@contextmanager
def _reserve_cache_capacity(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Block until ``row_count`` rows can be reserved in the cache budget. A fit larger than the budget runs alone."""
    budget = (
        int(spark.conf.get(CACHED_ROWS_SETTING, str(DEFAULT_CACHED_ROWS)))
        * spark.sparkContext.defaultParallelism
    )
    with _fit_ended:
        _fit_ended.wait_for(
            lambda: not _active_fit_row_counts
            or sum(_active_fit_row_counts) + row_count <= budget
        )
        _active_fit_row_counts.append(row_count)
    try:
        yield
    finally:
        with _fit_ended:
            _active_fit_row_counts.remove(row_count)
            _fit_ended.notify_all()


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("encoded"))
