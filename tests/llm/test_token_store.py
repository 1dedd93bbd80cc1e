import io
import shutil
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from formline.cli import main
from formline.llm import queries
from formline.llm.ragged import Ragged
from formline.llm.token_store import TokenStore
from formline.llm.tokenizer import DocumentTokenizer, resolve_tokenizer_path
from formline.llm.wavelet import Shard, write_shard
from tests.llm.support import (
    documents,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, read_arrow_table

VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return DocumentTokenizer.from_file(resolve_tokenizer_path(VOCABULARY), 2)


def write_token_file(tokens, **options):
    buffer = io.BytesIO()
    write_shard(
        buffer,
        pa.array([None, 9], pa.int64()),
        Ragged.from_lengths(tokens, [0, len(tokens)]),
        **options,
    )
    buffer.seek(0)
    return buffer


@pytest.mark.parametrize(
    ("length", "limit"), [(0, 1), (1, 1), (64, 2), (640, 5), (1000, 256), (777, 70_000)]
)
def test_shard_queries_match_numpy_reference(length, limit):
    rng = np.random.default_rng(length)
    tokens = rng.integers(limit, size=length)
    shard = Shard(write_token_file(tokens, block_bits=64))
    positions = rng.permutation(length)

    assert shard.doc_ids.to_pylist() == [None, 9]
    assert np.array_equal(shard.documents().values, tokens)
    assert np.array_equal(shard.access(positions), tokens[positions])
    for token in (*tokens[:5].tolist(), 0, limit - 1, limit + 1, -1):
        assert np.array_equal(shard.occurrences(token), np.flatnonzero(tokens == token))
        assert shard.count(token) == (tokens == token).sum()
        assert (
            shard.count(token, length // 3, length // 2)
            == (tokens[length // 3 : length // 2] == token).sum()
        )


def test_shard_compresses_bit_planes_and_rejects_other_file_formats():
    tokens = np.random.default_rng(0).zipf(1.3, 500_000) % 50_000

    assert len(write_token_file(tokens).getvalue()) < 0.6 * 2 * len(tokens)
    with pytest.raises(ValueError, match="not a token shard"):
        Shard(io.BytesIO(b"PAR1"))


def test_stored_tokens_match_reference_tokenizer_in_doc_id_order(
    spark, corpus_dir, short_segments
):
    expected, start = [], 0
    for row in read_arrow_table(corpus_dir, "documents").sort_by("doc_id").to_pylist():
        ids = np.array(get_reference_token_ids(VOCABULARY, row["text"], 2), "<u4")
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": zlib.crc32(ids),
            }
        )
        start += len(ids)

    assert_same_rows(queries.token_shards(spark, corpus_dir), expected)


def test_copied_store_supports_cross_shard_queries_and_ignores_orphan_files(
    spark, tokenizer, tmp_path
):
    texts = [generate_text(seed, 50) for seed in range(40)]
    TokenStore.write(documents(spark, texts), tokenizer, str(tmp_path / "first"))
    shutil.copytree(tmp_path / "first", tmp_path / "a copy")
    shard_path = next(Path(tmp_path, "a copy").rglob("*.wavelet"))
    shutil.copy(shard_path, shard_path.with_name("lost attempt.wavelet"))
    store = TokenStore.open(spark, str(tmp_path / "a copy"))
    encoded = [get_reference_token_ids(VOCABULARY, text, 2) for text in texts]
    stream = [
        (token, doc_id, offset)
        for doc_id, ids in enumerate(encoded)
        for offset, token in enumerate(ids)
    ]
    positions = [0, 1234, len(stream) - 1]
    most_common = Counter(token for token, _, _ in stream).most_common(1)[0]

    assert store.manifest.count() > 1
    assert dict(store.tokens_at([*positions, -1, 10**9]).collect()) == {
        pos: stream[pos][0] for pos in positions
    }
    assert dict(store.counts([2, most_common[0], 60_000]).collect()) == dict(
        [(2, 40), most_common, (60_000, 0)]
    )
    assert sorted(store.occurrences(most_common[0]).collect()) == [
        (position, *location)
        for position, (token, *location) in enumerate(stream)
        if token == most_common[0]
    ]


def test_cli_writes_token_store(spark, tiny_dir, output):
    assert (
        main(["token_shards", "--data", tiny_dir, "--output", output], [queries]) == 0
    )
    assert (
        TokenStore.open(spark, output).documents().count()
        == read_arrow_table(tiny_dir, "documents").num_rows
    )


def test_stores_all_edge_case_rows_contiguously(
    tokenizer, odd_documents, no_documents, output
):
    rows = (
        TokenStore.write(odd_documents, tokenizer, output, shard_tokens=1)
        .documents()
        .orderBy("start")
        .collect()
    )

    assert [row.doc_id for row in rows] == [None, -7, *range(14), 50, 50, 51, 51]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == Counter(
        (doc_id, *get_reference_token_ids(VOCABULARY, text, 2))
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert TokenStore.write(no_documents, tokenizer, output).documents().collect() == []
