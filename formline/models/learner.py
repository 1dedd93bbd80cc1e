"""Gradient boosting on cached blocks of binned rows, using the params and model class of ``pyspark.ml``.

``GBTClassifier`` keeps several objects per row and allocates new ones in every round. Here each row is stored as one
byte per feature plus its label and margin. Split candidates, loss and gain are the same, so the trees are identical
except where two splits tie.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import batched, count, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from formline.models.histograms import Block, to_boosting_step, grow_tree, with_steps
from formline.models.nodes import build_node_table
from formline.sources import files
from formline.sources.tables import create_local_dataframe
from formline.workspace import scratch_path

# ``GBTClassifier`` samples about this many rows to choose split candidates. The trees are trained on all rows.
_SPLIT_SAMPLE_ROWS = 10_000

_BATCHES_PER_BLOCK = 8
_MAX_ROWS_PER_TASK = 4_000_000

# Re-evaluating a few small trees is cheaper than re-caching margins, so wait until this many nodes have accumulated.
_NODES_PER_REWRITE = 120

# Each margin rewrite extends the RDD lineage, so checkpoint periodically to truncate it.
_REWRITES_PER_CHECKPOINT = 16


class BlockLearner(GBTClassifier):
    """Block-based GBT estimator that trains on the ``features``, ``label`` and ``weight`` columns.

    Supports the ``stepSize``, ``maxDepth``, ``maxBins``, ``maxIter`` and ``seed`` params.
    """

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        # Blocks do not help on a single partition, where job scheduling overhead dominates.
        if dataset.rdd.getNumPartitions() == 1:
            return super()._fit(dataset)
        with self.resumable(dataset) as fit_rounds:
            return fit_rounds(self.getMaxIter())

    @contextmanager
    def resumable(
        self, rows: DataFrame
    ) -> Iterator[Callable[[int], GBTClassificationModel]]:
        """Yield a function that returns the model for a given number of rounds, reusing trees already trained."""
        fitted_trees = []

        def fit_rounds(num_rounds: int) -> GBTClassificationModel:
            fitted_trees.extend(
                islice(tree_iter, max(num_rounds - len(fitted_trees), 0))
            )
            return self._model_of(rows, fitted_trees[:num_rounds])

        with closing(self._grow(rows)) as tree_iter:
            yield fit_rounds

    def _grow(self, rows: DataFrame) -> Iterator[pa.Table]:
        """Yield one node table per boosting round indefinitely. Close the generator to unpersist the cached blocks."""
        spark = rows.sparkSession
        agg_exprs = (F.count("*"), F.sum("weight"), F.bool_or(F.col("weight") != 1))
        row_count, total_weight, is_weighted = rows.agg(*agg_exprs).first()
        thresholds = self._thresholds(rows, row_count, total_weight)
        cores = spark.sparkContext.defaultParallelism
        bin_counts = [len(edges) + 1 for edges in thresholds]
        max_partitions = cores * math.ceil(row_count / (cores * _MAX_ROWS_PER_TASK))
        blocks = _blocks(rows, thresholds, is_weighted, max_partitions)
        tree_ids = count()
        cached_rdds = []
        checkpoint_path = None
        try:
            for rewrite_count in count(1):
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                if should_checkpoint := rewrite_count % _REWRITES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                steps = ()
                while sum(len(route) for route, _ in steps) < _NODES_PER_REWRITE:
                    tree_id, nodes = next(tree_ids), grow_tree(
                        blocks, steps, bin_counts, self.getMaxDepth()
                    )
                    if len(cached_rdds) > 1:
                        cached_rdds.pop(0).unpersist()
                    if should_checkpoint and not steps:
                        stale_path, checkpoint_path = (
                            checkpoint_path,
                            blocks.getCheckpointFile(),
                        )
                        if stale_path:
                            files.remove(spark, stale_path)
                    yield build_node_table(tree_id, nodes, thresholds)
                    steps += (to_boosting_step(nodes, self._scale(tree_id)),)
                blocks = blocks.map(partial(with_steps, steps))
        finally:
            for blocks in cached_rdds:
                blocks.unpersist()
            if checkpoint_path:
                files.remove(spark, checkpoint_path)

    def _model_of(
        self, rows: DataFrame, trees: Sequence[pa.Table]
    ) -> GBTClassificationModel:
        """Build a model from the first trees trained on ``rows``.

        ``pyspark.ml`` only accepts trees from a saved model, so they are written to a scratch path and loaded back.
        """
        spark = rows.sparkSession
        num_features = len(rows.select("features").first().features)
        tree_metadata = self._metadata(
            spark, "regression.DecisionTreeRegressionModel", ["maxDepth", "maxBins"]
        )
        param_names = [
            "impurity",
            "maxDepth",
            "maxBins",
            "maxIter",
            "stepSize",
            "seed",
            "weightCol",
        ]
        counts = {"numFeatures": num_features, "numTrees": len(trees)}
        model_metadata = self._metadata(
            spark, "classification.GBTClassificationModel", param_names, **counts
        )
        metadata_rows = [
            (tree_id, tree_metadata, self._scale(tree_id))
            for tree_id in range(len(trees))
        ]
        with scratch_path(spark) as path:
            files.write_text(spark, f"{path}/metadata/part-00000", model_metadata)
            metadata_df = create_local_dataframe(
                spark, metadata_rows, "treeID int, metadata string, weights double"
            )
            metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")
            spark.createDataFrame(
                pa.concat_tables(trees).combine_chunks()
            ).write.parquet(f"{path}/data")
        return GBTClassificationModel.load(path)

    def _scale(self, number: int) -> float:
        """Return the tree's weight: 1 for the first tree, which fits the labels directly, otherwise the step size."""
        return self.getStepSize() if number else 1.0

    def _metadata(
        self, spark: SparkSession, name: str, settings: Sequence[str], **more: int
    ) -> str:
        base = {
            "class": f"org.apache.spark.ml.{name}",
            "uid": self.uid,
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        param_map = {param: self.getOrDefault(param) for param in settings}
        return json.dumps(
            {**base, "paramMap": param_map, "defaultParamMap": {}, **more}
        )

    def _thresholds(
        self, rows: DataFrame, row_count: int, weight: float
    ) -> list[np.ndarray]:
        """Compute each feature's split candidates from the same rows that ``GBTClassifier`` samples for this seed."""
        spark = rows.sparkSession
        bins = min(self.getMaxBins(), row_count)
        fraction = min(_SPLIT_SAMPLE_ROWS / row_count, 1.0)
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            self.getSeed()
        ).nextInt()
        sample_rdd = rows._jdf.javaRDD().sample(False, fraction, seed)
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, rows._jdf.schema()), spark
        )
        table = sample_df.select(
            "weight", vector_to_array("features").alias("features")
        ).toArrow()
        columns = (
            table["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            .T
        )
        return [
            _compute_quantile_thresholds(
                values, table["weight"].to_numpy(), fraction * weight, bins
            )
            for values in columns
        ]


def _compute_quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, total_weight: float, bins: int
) -> np.ndarray:
    """Return the midpoints between distinct values that form bins of roughly equal weight.

    Any shortfall from the sample's expected ``total_weight`` is assigned to the value 0.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := total_weight - weights.sum()) > 100 * np.finfo(float).eps * len(
        values
    ):
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    cum_weights = np.bincount(inverse, weights).cumsum().tolist()
    if len(midpoints) < bins:
        return midpoints
    thresholds, target = [], total_weight / bins
    for midpoint, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:], strict=False
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            thresholds.append(midpoint)
            target += total_weight / bins
    return np.array(thresholds)


def _blocks(
    rows: DataFrame,
    thresholds: Sequence[np.ndarray],
    is_weighted: bool,
    max_partitions: int,
) -> RDD:
    """Bin the rows and pack them into an RDD of blocks with at most ``max_partitions`` partitions."""
    num_features = len(thresholds)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_BLOCK)):
            columns = batch["features"].flatten().to_numpy().reshape(-1, num_features).T
            bins = np.array(
                [
                    edges.searchsorted(col)
                    for edges, col in zip(thresholds, columns, strict=True)
                ],
                np.uint8,
            )
            weight = batch["weight"].to_numpy() if is_weighted else np.empty(0)
            arrays = {"bins": bins, "sign": batch["sign"].to_numpy(), "weight": weight}
            yield pa.record_batch(
                {name: [arr.tobytes()] for name, arr in arrays.items()}
            )

    def unpack(row: Row) -> Block:
        weight = np.frombuffer(row.weight) if is_weighted else None
        return (
            np.frombuffer(row.bins, np.uint8).reshape(num_features, -1),
            np.frombuffer(row.sign, np.int8),
            weight,
            None,
        )

    label = F.col("label")
    sign = (
        F.when(label.isin(0, 1), 2 * label - 1)
        .otherwise(F.raise_error("labels must be 0 or 1"))
        .cast("tinyint")
    )
    input_df = rows.select(
        sign, F.col("weight").cast("double"), vector_to_array("features")
    )
    packed_df = input_df.toDF("sign", "weight", "features").mapInArrow(
        pack, "bins binary, sign binary, weight binary"
    )
    return (
        packed_df.coalesce(max_partitions)
        if max_partitions < rows.rdd.getNumPartitions()
        else packed_df
    ).rdd.map(unpack)
