"""Top-k maximum inner product search between a block of queries and a block of vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formline.llm.ragged import Ragged, group_indices, local_indices

NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "leaf": pa.int32(),
    }
)
QUERIES_PER_BATCH = 256


def matrix(table: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    """Convert the ``vector`` column to a 2D array. Every vector must have ``dim`` components."""
    return np.asarray(pc.list_flatten(table["vector"]), np.float64).reshape(-1, dim)


def search_top_k(
    candidates: pa.Table,
    queries: pa.Table,
    dim: int,
    k: int,
    leaves: Ragged | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` candidates per query, excluding self-matches and searching only its ``leaves`` if given.

    Rounding in matrix multiplication varies between columns, so those scores are only used to build a shortlist. The
    shortlist is rescored component by component so that identical vectors get identical scores.
    """
    candidates = _drop_excess_duplicates(candidates, dim, k + 1).sort_by("leaf")
    ids = candidates["vec_id"].to_numpy()
    leaf_ids = candidates["leaf"].to_numpy()
    vectors = matrix(candidates, dim)
    for start in range(0, len(queries) if len(ids) else 0, QUERIES_PER_BATCH):
        batch = slice(start, start + QUERIES_PER_BATCH)
        query_ids, query_vectors = queries["vec_id"][batch].to_numpy(), matrix(
            queries[batch], dim
        )
        approx_scores = (
            query_vectors @ vectors.T
            if leaves is None
            else _masked_inner_products(
                query_vectors, leaves.rows(batch), vectors, leaf_ids
            )
        )
        approx_scores[query_ids[:, None] == ids] = -np.inf
        kth_best = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        tolerance = (
            4
            * dim
            * np.finfo(float).eps
            * np.abs(query_vectors).sum(axis=1)
            * np.abs(vectors).max()
        )
        rows, columns = np.nonzero(
            (approx_scores >= (kth_best - tolerance)[:, None])
            & (approx_scores > -np.inf)
        )
        scores = sum(
            query_vectors[rows, component] * vectors[columns, component]
            for component in range(dim)
        )
        top_k = np.lexsort((ids[columns], -scores, rows))[
            local_indices(np.bincount(rows)) < k
        ]
        rows, columns = rows[top_k], columns[top_k]
        yield pa.record_batch(
            [query_ids[rows], ids[columns], scores[top_k], leaf_ids[columns]],
            schema=NEIGHBOUR_SCHEMA,
        )


def _drop_excess_duplicates(
    candidates: pa.Table, dim: int, max_copies: int
) -> pa.Table:
    """Keep only the ``max_copies`` smallest ids for each distinct vector, since ties are broken by smallest id."""
    candidates = candidates.sort_by("vec_id")
    vector_bytes = matrix(candidates, dim).view(f"V{8 * dim}").ravel()
    _, inverse, counts = np.unique(
        vector_bytes, return_inverse=True, return_counts=True
    )
    return candidates.take(
        np.argsort(inverse, kind="stable")[local_indices(counts) < max_copies]
    )


def _masked_inner_products(
    queries: np.ndarray, leaves: Ragged, vectors: np.ndarray, leaf_ids: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with the vectors in its leaves. All other entries are ``-inf``."""
    products = np.full((len(queries), len(vectors)), -np.inf)
    query_indices = leaves.row_numbers()
    for leaf, positions in group_indices(leaves.values):
        leaf_slice = slice(*np.searchsorted(leaf_ids, np.int32([leaf, leaf + 1])))
        query_rows = query_indices[positions]
        products[query_rows, leaf_slice] = queries[query_rows] @ vectors[leaf_slice].T
    return products
