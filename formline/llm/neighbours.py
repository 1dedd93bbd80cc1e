"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Adjacent leaves are packed into shards
of bounded size. An oversized leaf, such as one with a million copies of a vector, is split across several shards.

Queries probe leaves in best-bin-first order. The probe count is calibrated by computing exact neighbours for a sample
of queries with brute force, then increasing the count until the target recall is reached. Each query is routed to the
shards containing its leaves. Hot shards are replicated to limit each task to about one block of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formline.functions.literals import json_literal
from formline.llm.inner_products import (
    NEIGHBOUR_SCHEMA,
    QUERIES_PER_BATCH,
    matrix,
    search_top_k,
)
from formline.llm.kmeans_tree import KMeansTree
from formline.llm.ragged import Ragged, group_indices, local_indices
from formline.operators.checks import require_columns
from formline.operators.joins import lookup
from formline.operators.layout import repartition_small_scan
from formline.operators.ranking import top_k
from formline.workspace import materialize

_PROBE_GROWTH_FACTOR = 1.1


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters and limits on the data collected to the driver or sent to every task.

    Attributes:
        sample_rows: Number of vectors used to fit the tree, sampled by ID hash.
        branching: Number of children per node.
        leaf_size: Number of sample vectors per leaf.
        shard_rows: Number of vectors a task searches at once.
        block_queries: Number of queries a task processes at once.
        calibration_queries: Number of queries used to measure recall, sampled by ID hash.
    """

    sample_rows: int = 65_536
    branching: int = 32
    leaf_size: int = 32
    shard_rows: int = 8192
    block_queries: int = 2048
    calibration_queries: int = 256
    seed: int = 42


DEFAULT_SETTINGS = IndexSettings()


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query and the recall it achieved on the sampled queries."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, the indexed ``rows`` with their ``leaf`` and ``shard``, and each leaf's size and shards.

    Inputs must have ``vec_id`` and ``embedding``; other columns are ignored. Rows with a null ID are dropped, as are
    vectors that are null, empty, all zero or contain a null or non-finite component. Duplicate IDs keep the
    lexicographically greatest vector. Shorter vectors are zero-padded. An empty index returns no results.
    """

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray
    shards_of_leaf: Ragged
    settings: IndexSettings

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = DEFAULT_SETTINGS
    ) -> "VectorIndex":
        """Fit the tree and index every valid vector."""
        valid_vectors = _filter_valid_vectors(embeddings)
        width = valid_vectors.agg(F.max(F.size("vector"))).first()[0] or 1
        vectors = _deduplicate_vectors(valid_vectors, width)
        sample = matrix(_sample_vectors(vectors, settings.sample_rows), width)
        tree = KMeansTree.fit(
            sample, settings.branching, settings.leaf_size, settings.seed
        )

        def assign_leaves(column: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaf_of(column.flatten().to_numpy().reshape(-1, width))
            )

        indexed = materialize(
            vectors.withColumn("leaf", F.arrow_udf(assign_leaves, "int")("vector"))
        )
        sizes = np.zeros(len(tree.centres), np.int64)
        leaf_counts = indexed.groupBy("leaf").count().toArrow()
        sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        n_shards = -(-sizes // settings.shard_rows)
        first_shards = (np.cumsum(sizes) - sizes) // settings.shard_rows
        shard = _look_up_by_leaf(first_shards) + F.pmod(
            F.xxhash64("vec_id"), _look_up_by_leaf(n_shards)
        )
        shards_of_leaf = Ragged.from_lengths(
            np.repeat(first_shards, n_shards) + local_indices(n_shards), n_shards
        )
        return cls(
            tree, indexed.withColumn("shard", shard), sizes, shards_of_leaf, settings
        )

    def search(self, queries: DataFrame, k: int, recall: float = 0.95) -> DataFrame:
        """Find the top ``k`` neighbours by calling ``visit`` with a probe count calibrated to reach ``recall``."""
        return self.visit(queries, k, self.calibrate(queries, k, recall).visits)

    def calibrate(self, queries: DataFrame, k: int, recall: float) -> Calibration:
        """Increase the probe count until mean recall on a sample, minus two standard errors, reaches ``recall``."""
        width = self.tree.width
        sample = _sample_vectors(
            _deduplicate_vectors(_filter_valid_vectors(queries), width),
            self.settings.calibration_queries,
        )

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from search_top_k(
                    pa.Table.from_batches([batch]), sample, width, k
                )

        ground_truth = _rank_neighbours(
            self.rows.mapInArrow(
                search_brute_force, from_arrow_schema(NEIGHBOUR_SCHEMA)
            ),
            k,
        ).toArrow()
        vectors_by_id = dict(
            zip(sample["vec_id"].to_pylist(), matrix(sample, width), strict=True)
        )
        required_visits = []
        for query_id, row_indices in group_indices(ground_truth["query_id"].to_numpy()):
            leaf_ranks = {
                leaf: rank
                for rank, leaf in enumerate(
                    self.tree.best_bins_first(vectors_by_id[query_id]), 1
                )
            }
            required_visits.append(
                np.array(
                    [
                        leaf_ranks[leaf]
                        for leaf in ground_truth["leaf"].take(row_indices).to_pylist()
                    ]
                )
            )
        visits = 1
        while required_visits and visits < self.tree.n_leaves:
            recalls = np.array([(ranks <= visits).mean() for ranks in required_visits])
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= recall:
                return Calibration(visits, float(recalls.mean()))
            visits = math.ceil(visits * _PROBE_GROWTH_FACTOR)
        return Calibration(self.tree.n_leaves, 1.0)

    def visit(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Probe ``visits`` leaves per query and return its top ``k`` neighbours.

        The result has ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. Extra leaves are probed if the
        first ones contain too few vectors. A query never matches its own ID. The score is the double-precision inner
        product of the original vectors, with ties broken by the smaller ID.
        """
        width = self.tree.width

        def search_shard(shard_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            leaf_lists = shard_queries["leaves"].combine_chunks()
            leaves = Ragged.from_lengths(
                leaf_lists.flatten().to_numpy(), leaf_lists.value_lengths().to_numpy()
            )
            return pa.Table.from_batches(
                search_top_k(candidates, shard_queries, width, k, leaves),
                NEIGHBOUR_SCHEMA,
            )

        routes = materialize(
            self._routes(
                _deduplicate_vectors(_filter_valid_vectors(queries), width), k, visits
            )
        )
        replica_counts = routes.groupBy("shard").agg(
            F.ceil(F.count("*") / self.settings.block_queries).alias("copies")
        )
        query_salt = F.pmod(F.xxhash64("vec_id"), "copies")
        all_salts = F.expr("explode(sequence(0L, copies - 1))")
        salted_queries = lookup(routes, replica_counts, ["shard"], "inner").withColumn(
            "copy", query_salt
        )
        candidates = lookup(self.rows, replica_counts, ["shard"], "inner").withColumn(
            "copy", all_salts
        )
        salted_queries, candidates = (
            df.drop("copies").groupBy("shard", "copy")
            for df in (salted_queries, candidates)
        )
        neighbours = salted_queries.cogroup(candidates).applyInArrow(
            search_shard, from_arrow_schema(NEIGHBOUR_SCHEMA)
        )
        return _rank_neighbours(neighbours, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _routes(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return one row per query and target ``shard``, with the ``leaves`` to probe in that shard."""
        tree = self.tree
        shards_of_leaf = self.shards_of_leaf
        leaf_sizes = self.leaf_sizes

        def select_leaves(query: np.ndarray) -> np.ndarray:
            ranked_leaves = tree.best_bins_first(query)
            leaves = list(islice(ranked_leaves, visits))
            while (
                leaf_sizes[leaves].sum() <= k
                and (leaf := next(ranked_leaves, None)) is not None
            ):
                leaves.append(leaf)
            return np.array(leaves, np.int32)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query_batch in pa.Table.from_batches([batch]).to_batches(
                    QUERIES_PER_BATCH
                ):
                    leaves_per_query = [
                        select_leaves(query)
                        for query in matrix(query_batch, tree.width)
                    ]
                    leaves = Ragged.from_lengths(
                        np.concatenate(leaves_per_query),
                        list(map(len, leaves_per_query)),
                    )
                    yield _route_queries_to_shards(query_batch, leaves, shards_of_leaf)

        # Repartition because routing costs far more than adaptive query execution would infer from the input size.
        repartitioned = repartition_small_scan(materialize(queries), "vec_id")
        return repartitioned.mapInArrow(
            route_batches,
            "vec_id bigint, vector array<double>, shard bigint, leaves array<int>",
        )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    require_columns(embeddings, ["vec_id", "embedding"], "embeddings")
    rows = embeddings.selectExpr(
        "cast(vec_id AS bigint) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = F.forall(
        "vector",
        lambda component: component.isNotNull() & (F.abs(component) < math.inf),
    )
    return rows.dropna().where(
        is_finite & F.exists("vector", lambda component: component != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, width: int) -> DataFrame:
    """Keep the greatest vector per ID, zero-padded or truncated to ``width``.

    Truncating a query is safe because components beyond the index width would only be multiplied by zero.
    """
    padded = F.concat(F.max("vector"), F.array_repeat(F.lit(0.0), width))
    return vectors.groupBy("vec_id").agg(F.slice(padded, 1, width).alias("vector"))


def _sample_vectors(vectors: DataFrame, sample_size: int) -> pa.Table:
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()


def _look_up_by_leaf(values: np.ndarray) -> Column:
    return json_literal(values.tolist(), "array<bigint>")[F.col("leaf")]


def _route_queries_to_shards(
    queries: pa.RecordBatch, leaves: Ragged, shards_of_leaf: Ragged
) -> pa.RecordBatch:
    shards = leaves.expand(shards_of_leaf)
    keys = shards.values * len(queries) + shards.row_numbers()
    unique_keys, leaf_counts = np.unique(keys, return_counts=True)
    sorted_leaves = np.repeat(leaves.values, shards_of_leaf.lengths[leaves.values])[
        np.argsort(keys)
    ]
    routes = queries.take(unique_keys % len(queries)).append_column(
        "shard", pa.array(unique_keys // len(queries))
    )
    return routes.append_column(
        "leaves", Ragged.from_lengths(sorted_leaves, leaf_counts).to_lists()
    )


def _rank_neighbours(neighbours: DataFrame, k: int) -> DataFrame:
    return top_k(neighbours, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
