import math
import random
import zlib

import numpy as np
import pytest

from formline.llm import queries
from formline.llm.bin_search import best_fit_decreasing, improve_by_swaps
from formline.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from formline.llm.tokenizer import DocumentTokenizer, resolve_tokenizer_path
from formline.operators.checks import InputError
from formline.sources.tables import create_local_dataframe
from tests.llm.support import (
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_arrow_table

VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer.from_file(resolve_tokenizer_path(VOCABULARY), 0)


def count_contiguous_sequences(packed_df, capacity):
    pieces = (
        packed_df.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = pieces.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets == pieces["offset"] + pieces["length"]
    ).all() and end_offsets.max() <= capacity
    return pieces["sequence_id"].nunique()


@pytest.mark.parametrize(
    ("lengths", "start"),
    [
        pytest.param([6, 4, 10], [[0], [1], [2]], id="a move"),
        pytest.param([4, 4, 3, 3, 3, 3], [[0, 2], [3, 4, 5], [1]], id="one for one"),
        pytest.param([7, 3, 3, 3, 4], [[0], [1, 2, 3], [4]], id="two for one"),
    ],
)
def test_swaps_eliminate_a_bin(lengths, start):
    bins = improve_by_swaps(start, lengths, 10)

    assert [sum(lengths[piece] for piece in pieces) for pieces in bins] == [10, 10]


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 2048), (1, 40), (1025, 2048), (700, 700), (300, 900)]
)
def test_local_search_preserves_pieces_and_never_adds_bins(shortest, longest):
    rng = random.Random(4)
    lengths = [rng.randint(shortest, longest) for _ in range(3000)]
    initial_bins = best_fit_decreasing(lengths, 2048)
    bins = improve_by_swaps(initial_bins, lengths, 2048)

    assert sorted(piece for pieces in bins for piece in pieces) == list(range(3000))
    assert max(sum(lengths[piece] for piece in pieces) for pieces in bins) <= 2048
    assert len(bins) <= len(initial_bins)


def test_local_search_removes_most_excess_bins_left_by_best_fit():
    rng = random.Random(4)
    lengths = [rng.randint(300, 900) for _ in range(3000)]
    initial_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = sum(lengths) / 2048

    assert (
        len(improve_by_swaps(initial_bins, lengths, 2048)) - lower_bound
        < (len(initial_bins) - lower_bound) / 2
    )


def test_pieces_match_reference_tokenizer_and_packing_is_near_optimal(
    spark, corpus_dir
):
    expected = []
    for row in read_arrow_table(corpus_dir, "documents").to_pylist():
        ids = np.array(get_reference_token_ids(VOCABULARY, row["text"], 0), "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            piece_tokens = ids[start : start + 2048]
            expected.append(
                row
                | {
                    "piece": piece,
                    "start": start,
                    "length": len(piece_tokens),
                    "ids_crc32": zlib.crc32(piece_tokens),
                }
            )
    packed_df = queries.packed_sequences(spark, corpus_dir)

    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_contiguous_sequences(packed_df, 2048)
        <= math.ceil(sum(piece["length"] for piece in expected) / 2048) + 1
    )


def test_packs_edge_case_rows_across_multiple_groups(
    tokenizer, odd_documents, no_documents
):
    pieces_df = with_conflicting_columns(
        tokenize_and_split(odd_documents, tokenizer, 5000).select("doc_id", "length")
    )
    packed_df = pack_pieces(pieces_df, 5000, group_pieces=10)
    total_tokens = sum(
        len(get_reference_token_ids(VOCABULARY, text, 0))
        for _, text, _ in make_edge_case_rows()
    )

    assert count_contiguous_sequences(packed_df, 5000) >= total_tokens / 5000
    assert (
        packed_df.where("row = 'mine'").groupBy().sum("length").first()[0]
        == total_tokens
    )
    assert pack_pieces(tokenize_and_split(no_documents, tokenizer)).collect() == []


def test_assemble_sequences_concatenates_pieces_in_offset_order(spark, tokenizer):
    texts = ["a b c", None, "d e"]
    (sequence,) = assemble_sequences(
        pack_pieces(tokenize_and_split(documents(spark, texts), tokenizer))
    ).collect()

    assert (sequence.doc_ids, sequence.offsets) == ([0, 2, 1], [0, 4, 7])
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        token
        for doc_id in sequence.doc_ids
        for token in get_reference_token_ids(VOCABULARY, texts[doc_id], 0)
    ]


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(
            create_local_dataframe(spark, [(None,), (0,), (11,), (10,)], "length int"),
            capacity=10,
        )
