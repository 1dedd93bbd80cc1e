import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formline.llm import queries
from formline.llm.neighbours import IndexSettings, VectorIndex
from formline.sources.tables import create_local_dataframe
from tests.support import read_arrow_table

SMALL_INDEX_SETTINGS = IndexSettings(
    sample_rows=1500, branching=8, leaf_size=16, shard_rows=400, block_queries=50
)


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )


def validate_and_compute_recall(neighbours_df, vectors, k):
    """Validate ranks, ordering and scores, then return the mean recall@k against an exact search."""
    recalls = []
    for query_id, rows in (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        retrieved_ids = set(rows["vec_id"])
        assert list(rows["rank"]) == list(range(1, k + 1))
        assert list(rows["vec_id"]) == [
            vec_id for vec_id in exact_ranking if vec_id in retrieved_ids
        ]
        assert list(rows["score"]) == list(scores[rows["vec_id"]])
        recalls.append(len(retrieved_ids & set(exact_ranking[:k])) / k)
    assert len(recalls) == math.ceil(len(vectors) / 20)
    return np.mean(recalls)


def test_search_meets_target_recall_on_sample_embeddings(spark, small_dir):
    vectors = np.array(
        read_arrow_table(small_dir, "embeddings")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    neighbours_df = queries.nearest_neighbours(spark, small_dir)

    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert validate_and_compute_recall(neighbours_df, vectors, 20) >= 0.95


def test_clustered_vectors_with_varying_norms_need_few_leaf_probes(spark):
    rng = np.random.default_rng(3)
    directions = rng.normal(size=(40, 24))[rng.integers(40, size=6000)] + rng.normal(
        0, 0.3, (6000, 24)
    )
    vectors = directions * rng.uniform(0.7, 1.3, (6000, 1))
    df = make_embeddings_df(spark, vectors)
    index = VectorIndex.build(df, SMALL_INDEX_SETTINGS)
    queries_df = df.where("vec_id % 20 = 0")
    low_recall, high_recall = (
        index.calibrate(queries_df, 10, recall) for recall in (0.5, 0.95)
    )

    assert index.rows.count() == 6000
    assert low_recall.visits < high_recall.visits < index.tree.n_leaves / 5
    assert validate_and_compute_recall(
        index.visit(queries_df, 10, high_recall.visits), vectors, 10
    ) == pytest.approx(high_recall.recall, abs=0.02)


def test_heavily_duplicated_vector_is_spread_across_shards_and_ties_break_by_lowest_id(
    spark,
):
    vectors = np.random.default_rng(4).normal(size=(3000, 8))
    vectors[::3] = 3 * vectors[0]
    df = make_embeddings_df(spark, vectors)
    index = VectorIndex.build(df, SMALL_INDEX_SETTINGS)

    assert (
        index.rows.groupBy("shard").count().agg(F.max("count")).first()[0]
        < 2 * SMALL_INDEX_SETTINGS.shard_rows
    )
    assert (
        validate_and_compute_recall(
            index.visit(df.where("vec_id % 20 = 0"), 5, index.tree.n_leaves), vectors, 5
        )
        == 1
    )
    assert (
        validate_and_compute_recall(
            index.visit(df.where("vec_id % 20 = 0"), 200, 1), vectors, 200
        )
        > 0
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (1, [1.0, 2.0]),
        (1, [0.5, 9.0]),
        (2, [-3.0]),
        (2, [-3.0]),
    ]
    df = create_local_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
    df = df.withColumns(
        {name: F.lit("mine") for name in ("vector", "leaf", "shard", "score", "rank")}
    )

    assert sorted(VectorIndex.build(df).search(df, 20).collect()) == [
        (1, 1, 2, -3.0),
        (2, 1, 1, -3.0),
    ]
    for index_filter, query_filter in (
        ("vec_id = 1", "vec_id = 1"),
        ("false", "true"),
        ("true", "false"),
    ):
        assert (
            VectorIndex.build(df.where(index_filter))
            .search(df.where(query_filter), 20)
            .collect()
            == []
        )
