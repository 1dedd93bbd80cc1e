import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from formline.llm import near_duplicates, queries
from formline.llm.components import connected_components
from formline.llm.darts import (
    WeightedSets,
    dart_signatures,
    build_shingle_sets,
    weighted_jaccard,
)
from formline.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from formline.llm.ragged import Ragged
from formline.sources.tables import create_local_dataframe
from tests.llm.support import documents, generate_text, run_sql
from tests.support import assert_same_rows, read_arrow_table


def mutate_text(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1.0}, {1: 2.5}),
        ({1: 1.2, 2: 3.0}, {1: 1.9, 3: 0.4}),
        (dict.fromkeys(range(900), 1.0), {5: 100.0, 6: 1.0}),
    ],
)
def test_signature_collision_rate_approximates_weighted_jaccard(one, other):
    shingles = Ragged.from_lengths(
        np.array([*one, *other], np.uint64), [len(one), len(other)]
    )
    signature_a, signature_b = dart_signatures(
        WeightedSets(shingles, np.array([*one.values(), *other.values()])), 20_000
    )
    weights = [(one.get(key, 0), other.get(key, 0)) for key in one | other]

    assert (signature_a == signature_b).mean() == pytest.approx(
        sum(map(min, weights)) / sum(map(max, weights)), abs=0.01
    )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(1), "", generate_text(2, 5000), "two words"]
    batch_signatures = dart_signatures(build_shingle_sets(pa.array(texts), 5), 64)

    assert np.array_equal(
        batch_signatures,
        [
            dart_signatures(build_shingle_sets(pa.array([text]), 5), 64)[0]
            for text in texts
        ],
    )


def test_similarity_weights_repeated_shingles_and_ignores_case_and_whitespace():
    left, right = (
        build_shingle_sets(pa.array(texts), 2)
        for texts in (["a b a b", "A  b\nc"], ["a b c", "a b c"])
    )

    assert weighted_jaccard(left, right) == pytest.approx([1 / (3 + np.log(2)), 1])


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(5, leaf) for leaf in range(12)],
        (7, None),
        (99, 99),
    ]
    actual = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ).collect()
    )

    assert actual == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        range(1, 12), 0
    )


def test_clusters_match_all_pairs_reference_sql(spark, corpus_dir):
    expected = run_sql(
        "near_duplicate_classes", read_arrow_table(corpus_dir, "documents")
    )

    assert_same_rows(queries.near_duplicate_classes(spark, corpus_dir), expected)


def test_finds_pairs_not_involving_the_representative_of_a_large_bucket(spark):
    passage = generate_text("passage", 200)
    dissimilar_texts = [
        f"{passage} {generate_text(seed, 30 + seed % 20)}" for seed in range(60)
    ]
    borderline_texts = [
        mutate_text(generate_text("base", 200), seed, 2 + seed % 4)
        for seed in range(60)
    ]
    df = documents(
        spark,
        dissimilar_texts
        + [f"{text} {generate_text(text, 25)}" for text in dissimilar_texts[::3]]
        + borderline_texts,
    )
    expected = run_sql("near_duplicate_classes", df.toArrow()).drop_columns("kept")

    assert 60 < len(expected["class_id"].unique()) < 120
    assert_same_rows(
        cluster_near_duplicates(df, SimilaritySettings(bands=8, band_rows=1)), expected
    )


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    clusters_df = cluster_near_duplicates(
        documents(
            spark,
            [mutate_text(generate_text("base", 150), seed, 1) for seed in range(1500)],
        )
    )

    assert clusters_df.groupBy("class_id").count().collect() == [(0, 1500)]
    assert pair_counts[0] < 0.01 * (1500 * 1499 / 2) and pair_counts[1:] == [0, 0]


@pytest.mark.parametrize("fewest_own_words", [15, 28])
def test_templated_pages_avoid_all_pairs_comparison(
    spark, monkeypatch, fewest_own_words
):
    probe_counts = []
    original_seekers = near_duplicates._seekers

    def seekers_spy(*args):
        probe_counts.append(original_seekers(*args).count())
        return original_seekers(*args)

    monkeypatch.setattr(near_duplicates, "_seekers", seekers_spy)
    unique_word_counts = [fewest_own_words + page % 25 for page in range(500)]
    unique_texts = [
        " ".join(f"p{page}w{word}" for word in range(n_words))
        for page, n_words in enumerate(unique_word_counts)
    ]
    clusters_df = cluster_near_duplicates(
        documents(
            spark, [f"{generate_text('template', 204)} {text}" for text in unique_texts]
        )
    )

    # Any two pages share 200 shingles, so they are near duplicates if they have at most 50 page-specific words combined.
    expected = {
        page: 0 if fewest_own_words + n_words <= 50 else page
        for page, n_words in enumerate(unique_word_counts)
    }
    assert dict(clusters_df.collect()) == expected
    assert probe_counts == [0]


def test_prefix_filter_keeps_similar_pairs_at_max_length_ratio(spark):
    words = generate_text("long", 400).split()
    spans = [
        (start, start + length)
        for start in range(0, 200, 31)
        for length in (84, 104, 129, 161, 200)
    ]
    df = documents(spark, [" ".join(words[start:stop]) for start, stop in spans])
    singletons_df = df.selectExpr("doc_id", "text", "doc_id AS class_id")
    candidates_df = near_duplicates._prefix_pairs(
        near_duplicates._extract_prefix_shingles(singletons_df, SimilaritySettings()),
        SimilaritySettings(),
    )

    shingles = [set(range(start, stop - 4)) for start, stop in spans]
    expected_pairs = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingles), 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    }
    assert len(expected_pairs) > 10 and expected_pairs <= {
        tuple(sorted(pair)) for pair in candidates_df.collect()
    }


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)

    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert deduplicated_df.exceptAll(odd_documents).isEmpty()
    assert sorted(row.doc_id for row in deduplicated_df.select("doc_id").collect()) == [
        -7,
        0,
        *range(4, 14),
        50,
        51,
    ]


def test_empty_input_returns_no_clusters(no_documents):
    assert cluster_near_duplicates(no_documents).collect() == []
