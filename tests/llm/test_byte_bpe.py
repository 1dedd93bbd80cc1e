import re
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken

from formline.llm import queries
from formline.llm.byte_bpe import ByteBpe
from formline.llm.tokenizer import BYTE_LEVEL_PATTERN, resolve_tokenizer_path
from formline.sources.tables import create_local_dataframe
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan, read_arrow_table


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def encode(vocabulary):
    encoding = tiktoken.Encoding(
        "all",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=vocabulary.ranks(),
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_round_trip_digests_match_tiktoken_ids_and_original_texts(
    spark, corpus_dir, encode
):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := encode(row["text"])),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256((row["text"] or "").encode()).hexdigest(),
        }
        for row in read_arrow_table(corpus_dir, "documents").to_pylist()
    ]

    assert_same_rows(queries.byte_bpe_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize("block_bytes", [1, 1 << 25])
def test_encode_handles_edge_cases_and_preserves_duplicates(
    vocabulary, encode, odd_documents, block_bytes
):
    actual = vocabulary.encode(
        odd_documents.union(odd_documents), block_bytes
    ).collect()

    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(
        (doc_id, *encode(text)) for doc_id, text, _ in make_edge_case_rows() * 2
    )


def test_round_trip_handles_null_text_and_empty_input(spark, vocabulary, no_documents):
    assert vocabulary.decode(vocabulary.encode(documents(spark, [None]))).collect() == [
        (0, b"")
    ]
    assert vocabulary.decode(vocabulary.encode(no_documents)).collect() == []


def test_decode_replaces_unknown_ids_and_preserves_other_columns(
    spark, vocabulary, encode
):
    df = create_local_dataframe(
        spark,
        [(None,), ([],), ([*encode("a"), None, -1, 10**6],), (encode("é日"),)],
        "ids array<int>",
    )
    expected = [b"", b"", "a���".encode(), "é日".encode()]

    assert [row.decoded for row in vocabulary.decode(df).collect()] == expected
    conflicting_df = vocabulary.decode(with_conflicting_columns(df)).select(
        "position", "others", "decoded"
    )
    assert conflicting_df.collect() == [
        ("mine", "mine", decoded) for decoded in expected
    ]


def test_words_are_shuffled_once_and_decoding_adds_no_shuffle(
    spark, tiny_dir, vocabulary
):
    plan = get_executed_plan(
        vocabulary.decode(
            vocabulary.encode(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
        )
    )

    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "block",
        "block",
        "word",
    ]
