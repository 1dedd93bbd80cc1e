"""The insults and group names in these texts are synthetic test data."""

import random
from dataclasses import replace
from itertools import combinations, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from formline.llm import queries, toxicity
from formline.llm.factorization import FactorizationMachine
from formline.llm.presets import is_held_out
from formline.llm.ragged import Ragged
from formline.llm.toxicity import DEFAULT_SETTINGS, fit_toxicity
from formline.sources.tables import read_table, create_local_dataframe
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import (
    append_to_table,
    assert_same_rows,
    collect_column,
    read_arrow_table,
)


def labels(spark, rows):
    return create_local_dataframe(spark, list(rows), "doc_id bigint, toxic int")


def generate_toxic_words(count):
    return [
        "".join(letters) for letters in product("xz", ascii_lowercase, ascii_lowercase)
    ][:count]


@pytest.fixture(scope="module")
def model(spark):
    inflections = ["Gribble!", "gribbly", "gribbler"]
    texts = [
        f"{generate_text(i, 30)} {inflections[i % 3] * (i % 4 == 0)}"
        for i in range(200)
    ]
    return fit_toxicity(
        documents(spark, texts),
        labels(spark, [(i, int(i % 4 == 0)) for i in range(200)]),
    )


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(
        np.array([0.3]), rng.normal(size=5), rng.normal(size=(5, 3))
    )
    interactions = sum(
        fm.factors[i] @ fm.factors[j] for i, j in combinations([0, 2, 3], 2)
    )
    margin = 0.3 + fm.weights[[0, 2, 3]].sum() + interactions
    active_features = Ragged.from_lengths(np.array([0, 2, 3]), np.array([3]))

    assert fm.chances(active_features) == pytest.approx([1 / (1 + np.exp(-margin))])


def test_factors_learn_interactions_that_a_linear_model_cannot(spark):
    rng = random.Random(2)
    pairs = [
        (rng.choice(["vermin", "weeds"]), rng.choice(["zorbians", "quellings"]))
        for _ in range(800)
    ]
    toxic = [
        int(pair in (("vermin", "zorbians"), ("weeds", "quellings"))) for pair in pairs
    ]
    docs_df = documents(
        spark,
        [
            f"{insult} {generate_text(i, 8)} {group}"
            for i, (insult, group) in enumerate(pairs)
        ],
    )

    def compute_held_out_accuracy(rank):
        fitted = fit_toxicity(
            docs_df,
            labels(spark, enumerate(toxic[:600])),
            replace(DEFAULT_SETTINGS, rank=rank),
        )
        return np.mean(
            np.equal(
                collect_column(fitted.score(docs_df), "predicted", "doc_id"), toxic
            )[600:]
        )

    assert compute_held_out_accuracy(DEFAULT_SETTINGS.rank) > 0.98
    assert compute_held_out_accuracy(0) < 0.8


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, small_dir, tmp_path
):
    labels_df = read_table(spark, small_dir, "labels")
    scores_df = queries.toxicity_scores(spark, small_dir)
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert scores_df.columns == ["doc_id", "held_out", "score", "predicted"]
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.95

    append_to_table(tmp_path, "documents", read_arrow_table(small_dir, "documents"))
    append_to_table(
        tmp_path,
        "labels",
        labels_df.withColumn(
            "toxic", F.when(is_held_out(), 1).otherwise(F.col("toxic"))
        ),
    )
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores_df)


def test_detects_inflected_insult_at_end_of_long_text(spark, model):
    texts = [
        f"{'calm words ' * 200_000}{suffix}" for suffix in ("", "gribble", "GRIBBLES")
    ]

    assert collect_column(
        model.score(documents(spark, texts)).drop("text"), "predicted", "doc_id"
    ) == [0, 1, 1]


def test_scores_all_edge_case_rows_and_preserves_columns(
    model, odd_documents, no_documents
):
    scored_df = model.score(odd_documents)

    assert scored_df.where("score BETWEEN 0 AND 1 AND kept = 'mine'").count() == len(
        make_edge_case_rows()
    )
    assert scored_df.where("doc_id < 4").select("score").distinct().count() == 1
    assert_same_rows(
        model.drop_toxic(odd_documents.where("doc_id != 13")),
        odd_documents.where("doc_id != 13"),
    )
    assert model.score(no_documents).collect() == []


@pytest.mark.parametrize(
    ("marks", "chance"),
    [
        ([], 1 / 3),
        ([(None, 1), (4, None), (5, 7), (999, 1)], 1 / 3),
        ([(0, 0), (4, 0)], 1 / 7),
        ([(5, 0), (5, 1)], 0.6),
    ],
)
def test_predicts_constant_probability_when_a_class_is_missing(
    spark, odd_documents, marks, chance
):
    scores_df = (
        fit_toxicity(odd_documents, labels(spark, marks))
        .score(odd_documents)
        .select("score")
        .distinct()
    )

    assert [row.score for row in scores_df.collect()] == pytest.approx([chance])


def test_training_sample_is_capped_at_max_rows(spark):
    docs_df = documents(spark, [f"text {i}" for i in range(50)])
    labels_df = labels(spark, [(i, 0) for i in range(50)])
    fitted = fit_toxicity(
        docs_df.union(docs_df), labels_df, replace(DEFAULT_SETTINGS, max_rows=9)
    )

    assert np.exp(fitted.machine.bias) == pytest.approx([0.5 / (9 + 1)])


@pytest.mark.parametrize("ending", ["", " page{}"], ids=["exact copies", "near copies"])
def test_learns_insults_despite_heavily_duplicated_long_text(spark, ending):
    toxic_words = generate_toxic_words(10)
    toxic = [int(i % 4 == 0) for i in range(600)]
    texts = [
        f"{generate_text(i, 30)} {toxic_words[i // 4 % 10] * label}"
        for i, label in enumerate(toxic)
    ]
    duplicates = [
        " ".join(f"calm{j}" for j in range(1500)) + ending.format(i) for i in range(200)
    ]
    fitted = fit_toxicity(
        documents(spark, texts[:400] + duplicates),
        labels(spark, enumerate(toxic[:400] + [0] * 200)),
    )

    assert (
        collect_column(
            fitted.score(documents(spark, texts[400:])), "predicted", "doc_id"
        )
        == toxic[400:]
    )


def test_learns_large_toxic_vocabulary_across_all_batches(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_PORTION_BYTES", 100_000, raising=False)
    toxic_words = generate_toxic_words(1300)
    texts = [
        f"{generate_text(i, 3)} {word}"
        for i, word in enumerate(toxic_words * 5 + [""] * 13_000)
    ]
    fitted = fit_toxicity(
        documents(spark, texts), labels(spark, enumerate([1] * 6500 + [0] * 13_000))
    )
    test_texts = [
        f"{generate_text(-1 - i, 3)} {word}"
        for i, word in enumerate(toxic_words + [""] * 100, len(texts))
    ]

    assert (
        collect_column(
            fitted.score(documents(spark, test_texts)), "predicted", "doc_id"
        )
        == [1] * 1300 + [0] * 100
    )


def test_training_sample_is_deduplicated_with_majority_label(spark):
    docs_df = documents(spark, ["copied"] * 200 + [f"text {i}" for i in range(4)])
    labels_df = labels(spark, [(i, int(i == 0)) for i in range(204)])
    fitted = fit_toxicity(docs_df, labels_df, replace(DEFAULT_SETTINGS, max_rows=9))

    assert np.exp(fitted.machine.bias) == pytest.approx([0.5 / (5 + 1)])
