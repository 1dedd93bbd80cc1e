"""Test the array helpers and chunked tokenizer against pure Python and library results on unchunked texts."""

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from formline.llm import blocks
from formline.llm.ragged import Ragged, pack_varints, unpack_varints
from formline.llm.tokenizer import (
    BYTE_LEVEL_PATTERN,
    DocumentTokenizer,
    dictionary_encode_chunks,
    resolve_tokenizer_path,
)
from formline.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words
from formline.operators.checks import InputError
from tests.llm.support import EDGE_CASE_TEXTS, get_reference_token_ids

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　'sStTdé́Σ日😀.,!<|>09²«",
    "re",
    "ll",
    "  ",
    "<|endoftext|>",
]
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def make_ragged(rows, dtype=np.int64):
    return Ragged.from_lengths(
        np.array([value for row in rows for value in row], dtype), list(map(len, rows))
    )


def generate_edge_case_texts(count):
    rng = np.random.default_rng(5)
    return [
        "".join(rng.choice(EDGE_CASE_FRAGMENTS, rng.integers(12))) for _ in range(count)
    ] + EDGE_CASE_TEXTS[1:]


@deterministic_settings
@given(st.lists(st.lists(st.integers(0, 2**64 - 1))))
def test_varints_round_trip(rows):
    packed = pack_varints(make_ragged(rows, np.uint64))

    assert unpack_varints(packed).to_lists().to_pylist() == rows
    assert unpack_varints(packed[1:]).to_lists().to_pylist() == rows[1:]


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 2))),
    st.lists(st.lists(st.integers(0, 9)), min_size=3),
)
def test_expand_replaces_indices_with_table_rows(rows, table):
    expected = [[value for index in row for value in table[index]] for row in rows]

    assert (
        make_ragged(rows).expand(make_ragged(table)).to_lists().to_pylist() == expected
    )


def test_pages_preserve_rows_and_exceed_size_limit_only_for_single_oversized_text(
    monkeypatch,
):
    monkeypatch.setattr(blocks, "PAGE_BYTES", 100)
    texts = ["a" * 40, "b" * 40, "c" * 40, "d" * 500, "", "e"]
    pages = [
        page["text"].to_pylist()
        for page in blocks.pages([pa.record_batch({"text": texts})], row_bytes=1)
    ]

    assert pages == [texts[:2], texts[2:3], texts[3:4], texts[4:]]


@pytest.mark.parametrize(
    ("separator", "word"),
    [(WHITE_SPACE, r"\S+"), (NOT_ALPHANUMERIC, r"[\p{L}\p{M}\p{N}]+")],
)
def test_split_words_matches_regex(separator, word):
    texts = [text.lower() for text in generate_edge_case_texts(2000)]
    word_indices, words = split_words(pa.array(texts), separator)

    actual = pa.ListArray.from_arrays(
        pa.array(word_indices.offsets, pa.int32()), words.take(word_indices.values)
    )
    assert actual.to_pylist() == [regex.findall(word, text) for text in texts]


def test_pre_tokens_do_not_cross_chunk_boundaries():
    texts = generate_edge_case_texts(20_000)
    (page,), chunks = dictionary_encode_chunks([pa.record_batch({"text": texts})])
    pre_tokens = [
        regex.findall(BYTE_LEVEL_PATTERN, chunk) for chunk in chunks.to_pylist()
    ]

    for text, chunk_indices in zip(texts, page.to_lists().to_pylist(), strict=True):
        assert [
            token for i in chunk_indices for token in pre_tokens[i]
        ] == regex.findall(BYTE_LEVEL_PATTERN, text)


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(file_name):
    texts = generate_edge_case_texts(20_000)
    encoded = DocumentTokenizer.from_file(resolve_tokenizer_path(file_name), 7).encode(
        [pa.record_batch({"text": texts})]
    )

    assert [ids for _, page in encoded for ids in page.to_lists().to_pylist()] == [
        get_reference_token_ids(file_name, text, 7) for text in texts
    ]


def test_skips_chunking_when_tokens_can_span_words():
    line_tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "two words": 1}, unk_token="?")
    )
    line_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
    ((_, ids),) = DocumentTokenizer(line_tokenizer.to_str(), 9).encode(
        [pa.record_batch({"text": ["two words\nthree"]})]
    )

    assert ids.values.tolist() == [1, 0, 9]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")

    with pytest.raises(InputError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")
