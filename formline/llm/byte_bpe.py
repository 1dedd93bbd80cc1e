"""Byte-level BPE that encodes each distinct word in the corpus once.

Encoding explodes the texts into pre-tokens ("words") and their positions, repartitions by word, encodes each distinct
word once, then joins the token ids back and reassembles them by position. Two things limit shuffle size and skew:

- Words are deduplicated within each block of documents and assigned a slot (an index into the block's dictionary), so
  even the most frequent word in the corpus produces only one row per block.
- Positions bypass the shuffle by word. They are sent directly to block reassembly as a sequence of slots.

Decoding is a map-side join between the ids and a lookup table of token bytes. The table is small and indexed by id, so
every task gets a copy and can rebuild a text without a shuffle or exploding it into one row per token.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.functions.literals import json_literal
from formline.llm.blocks import block_key, blocks, validate_block_consistency
from formline.llm.frames import alias_passthrough_columns, order_deterministically
from formline.llm.ragged import Ragged, pack_varints, unpack_varints
from formline.llm.tokenizer import (
    BLOCK_BYTES,
    BYTE_LEVEL_PATTERN,
    dictionary_encode_chunks,
)
from formline.operators.checks import InputError, require_columns

# The token lookup table is shipped to every task. Public vocabularies are under a tenth of this limit.
MAX_RANK_FILE_BYTES = 64 << 20

_CHUNKS_PER_BATCH = 1 << 15
_TOKENS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer backed by a rank file, where each line holds a Base64-encoded token and its rank (token id)."""

    rank_file: bytes

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a ``.tiktoken`` file on the driver."""
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise InputError(f"{path} is larger than {MAX_RANK_FILE_BYTES} bytes")
        return cls(Path(path).read_bytes())

    def ranks(self) -> dict[bytes, int]:
        """Return the mapping from token bytes to token id."""
        fields = self.rank_file.split()
        return dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )

    def encode(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id`` and ``ids`` for each row, pre-tokenized by ``BYTE_LEVEL_PATTERN`` with no special tokens.

        Null and empty texts produce no ids, and long texts are never truncated. Rows with a null or duplicate
        ``doc_id`` are encoded normally. Other columns are ignored. Empty input produces an empty result.
        """
        texts = order_deterministically(documents)
        encoded_words = self._with_ids(_explode_word_slots(texts, block_bytes))
        cogrouped = (
            _build_word_positions(texts, block_bytes)
            .groupBy("block")
            .cogroup(encoded_words.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            _reassemble_token_ids, "doc_id bigint, ids array<int>"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace the ``ids`` column with a binary ``decoded`` column, without a shuffle.

        Null and empty arrays decode to empty bytes. Null and unknown ids decode to U+FFFD. All rows and other columns
        are preserved, except that an existing ``decoded`` column is overwritten.
        """
        require_columns(encoded, ["ids"], "encoded documents")
        base64_by_rank = {
            rank: base64.b64encode(token).decode()
            for token, rank in self.ranks().items()
        }
        vocab = json_literal(
            [base64_by_rank.get(rank) for rank in range(max(base64_by_rank) + 1)],
            "array<binary>",
        )
        # array_join only accepts strings, but it does not validate their bytes, so the cast is safe.
        tokens = F.transform(
            "ids", lambda token_id: F.get(vocab.cast("array<string>"), token_id)
        )
        decoded = F.coalesce(F.array_join(tokens, "", "\ufffd"), F.lit("")).cast(
            "binary"
        )
        passthrough = alias_passthrough_columns(encoded, ["ids", "decoded"])
        return encoded.select(*passthrough.hidden, decoded.alias("decoded")).select(
            *passthrough.restored, "decoded"
        )

    def _with_ids(self, word_slots: DataFrame) -> DataFrame:
        """Repartition by word, encode each distinct word once, and attach its packed ids to every matching slot."""

        def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = tiktoken.Encoding(
                "word",
                pat_str="(?s).+",
                mergeable_ranks=self.ranks(),
                special_tokens={},
            )
            for batch in batches:
                words = batch["word"].dictionary_encode()
                ids = [
                    encoder.encode_ordinary(word)
                    for word in words.dictionary.to_numpy(zero_copy_only=False)
                ]
                word_ids = Ragged.from_lengths(
                    np.fromiter(chain.from_iterable(ids), int), list(map(len, ids))
                )
                yield batch.drop_columns("word").append_column(
                    "ids", pack_varints(word_ids).take(words.indices)
                )

        by_word = word_slots.repartition("word").sortWithinPartitions("word")
        return by_word.mapInArrow(encode_words, "block bigint, slot int, ids binary")


def _pre_tokenize(block: list[pa.RecordBatch]) -> tuple[pa.Array, Iterator[Ragged]]:
    """Return the block's distinct words by descending frequency and, per page, the word slot at each position."""
    encoded_pages, chunks = dictionary_encode_chunks(block)
    find_words = regex.compile(BYTE_LEVEL_PATTERN).findall
    word_batches = []
    word_counts = []
    for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
        words = [
            find_words(chunk)
            for chunk in chunks.slice(start, _CHUNKS_PER_BATCH).to_numpy(
                zero_copy_only=False
            )
        ]
        word_batches.append(pa.array(list(chain.from_iterable(words)), pa.string()))
        word_counts.extend(map(len, words))
    encoded_words = (
        pa.chunked_array(word_batches, pa.string()).combine_chunks().dictionary_encode()
    )
    chunk_words = Ragged.from_lengths(encoded_words.indices.to_numpy(), word_counts)

    chunk_freqs = sum(
        np.bincount(page.values, minlength=len(chunks)) for page in encoded_pages
    )
    freq_order = np.argsort(
        -np.bincount(chunk_words.values, chunk_freqs[chunk_words.row_numbers()]),
        kind="stable",
    )
    chunk_slots = chunk_words.with_values(np.argsort(freq_order)[chunk_words.values])
    return encoded_words.dictionary.take(freq_order), (
        page.expand(chunk_slots) for page in encoded_pages
    )


def _explode_word_slots(texts: DataFrame, block_bytes: int) -> DataFrame:
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes):
            words, _ = _pre_tokenize(block)
            # Sort the words alphabetically for better shuffle compression.
            keys = np.full(len(words), block_key(block))
            slots = pc.sort_indices(words).cast(pa.int32())
            yield pa.record_batch(
                {"block": keys, "slot": slots, "word": words.take(slots)}
            )

    return texts.mapInArrow(explode, "block bigint, slot int, word string")


def _build_word_positions(texts: DataFrame, block_bytes: int) -> DataFrame:
    def pack_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_bytes):
            key, (_, slots_by_page) = block_key(block), _pre_tokenize(block)
            for page, slots in zip(
                block, map(pack_varints, slots_by_page), strict=True
            ):
                yield pa.record_batch(
                    {
                        "block": np.full(len(page), key),
                        "doc_id": page["doc_id"],
                        "slots": slots,
                    }
                )

    return texts.mapInArrow(pack_positions, "block bigint, doc_id bigint, slots binary")


def _reassemble_token_ids(positions: pa.Table, words: pa.Table) -> pa.Table:
    """Expand a block's word slots into token ids per document. Identical blocks end up in the same group."""
    distinct_slots, first_indices = np.unique(
        words["slot"].to_numpy(), return_index=True
    )
    ids_by_slot = unpack_varints(words["ids"].take(first_indices))
    ids_by_slot = ids_by_slot.with_values(ids_by_slot.values.astype(np.int32))
    batch_size = max(
        1, len(positions) * _TOKENS_PER_BATCH // max(1, positions["slots"].nbytes)
    )
    ids = []
    for batch in positions.to_batches(batch_size):
        slots = unpack_varints(batch["slots"])
        validate_block_consistency((slots.values < len(distinct_slots)).all())
        ids.append(
            slots.with_values(slots.values.view(np.int64))
            .expand(ids_by_slot)
            .to_lists()
        )
    return pa.table(
        {
            "doc_id": positions["doc_id"],
            "ids": pa.chunked_array(ids, pa.list_(pa.int32())),
        }
    )
