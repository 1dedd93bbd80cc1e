from math import log

import pytest

from formline.llm import queries
from formline.llm.language_model import (
    NgramLayout,
    count_ngrams,
    score_with_counts,
    score_within_corpus,
)
from formline.workspace import materialize
from tests.llm.support import documents, make_edge_case_rows, run_sql
from tests.support import (
    assert_same_rows,
    collect_column,
    get_executed_plan,
    read_arrow_table,
)


def test_scores_match_reference_sql(spark, corpus_dir):
    expected = run_sql(
        "language_model_scores", read_arrow_table(corpus_dir, "documents")
    )

    assert_same_rows(queries.language_model_scores(spark, corpus_dir), expected)


def test_scores_from_precomputed_counts_match_hand_computed_values(spark):
    layout = NgramLayout(order=3, shard_bits=4)
    counts_df = materialize(
        count_ngrams(documents(spark, ["a b c", "A, b d.", "b c"]), layout)
    )
    scores_df = score_with_counts(
        documents(spark, ["a b c", "d b c", "c new"]), counts_df, layout
    )

    assert collect_column(scores_df, "n_by_order", "doc_id") == [
        [0, 1, 1, 1],
        [0, 2, 1, 0],
        [1, 1, 0, 0],
    ]
    assert collect_column(scores_df, "log_score", "doc_id") == pytest.approx(
        [
            log(2 / 8 * 2 / 2 * 1 / 2),
            log(1 / 8 * 0.4 * 3 / 8 * 0.4 * 2 / 3),
            log(2 / 8 * 0.4**2 / 9),
        ]
    )


@pytest.mark.parametrize(
    "layout", [NgramLayout(3, 0), NgramLayout(3, 5, block_bytes=1)]
)
def test_scores_each_edge_case_row_separately_regardless_of_layout(
    spark, odd_documents, layout
):
    duplicated_rows = make_edge_case_rows() * 2
    expected = run_sql(
        "language_model_scores",
        documents(spark, [text for _, text, _ in duplicated_rows]).toArrow(),
    ).to_pylist()
    actual_df = score_within_corpus(odd_documents.union(odd_documents), layout).drop(
        "n_by_order"
    )

    assert_same_rows(
        actual_df,
        [row | {"doc_id": duplicated_rows[row["doc_id"]][0]} for row in expected],
    )


def test_supports_max_hash_width_and_higher_order_ngrams(spark):
    scores_df = score_within_corpus(
        documents(spark, ["a b c d e", "a b c d f"]),
        NgramLayout(order=5, shard_bits=20),
    )

    assert collect_column(scores_df, "n_by_order", "doc_id") == [[1, 1, 1, 1, 1, 0]] * 2


def test_handles_empty_input_and_null_text(spark, no_documents):
    assert score_within_corpus(no_documents).collect() == []
    assert score_within_corpus(documents(spark, [None])).collect() == [
        (0, 0, 0.0, [0, 0, 0, 0], None)
    ]


def test_counting_and_joining_share_one_shuffle(spark, tiny_dir):
    plan = get_executed_plan(
        score_within_corpus(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    )

    assert plan.count("MapInArrow explode") == 1


def test_rejects_nondeterministic_input(spark):
    nondeterministic_df = spark.range(3).selectExpr(
        "id AS doc_id", "reflect('java.util.UUID', 'randomUUID') AS text"
    )

    with pytest.raises(Exception, match="differed between two passes"):
        score_within_corpus(nondeterministic_df).collect()
