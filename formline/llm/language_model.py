"""Stupid Backoff scoring (Brants et al., 2007) using hash-partitioned n-gram count tables.

Documents are exploded into n-grams, which are joined to the count table for their hash partition ("shard"). The log
scores are then summed per document. No task holds more than one shard of the model at a time.

There are several n-grams per word, so one row per n-gram would shuffle many times the corpus size. Instead, n-grams are
pre-aggregated within each block of documents, and the distinct hashes are packed into one row per shard. Even a hot key
covering a third of the corpus is thus one entry per block. Lookups return counts in the same order, without the hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.blocks import block_key, blocks, validate_block_consistency
from formline.llm.frames import order_deterministically, total_text_bytes
from formline.llm.ragged import Ragged, pack_varints, local_indices, unpack_varints
from formline.llm.words import NOT_ALPHANUMERIC, combine_hashes, word_hashes

DEFAULT_ORDER = 3
DEFAULT_BACKOFF = 0.4

# This much text yields about 250,000 n-grams of one order after per-block deduplication, the target shard size.
_TEXT_BYTES_PER_SHARD = 3 << 20

# Hash bits that identify an n-gram within a shard. About one lookup in 300 million hits a hash collision.
_BITS_WITHIN_SHARD = 46

# Hash of the empty n-gram. It occurs once per word, so its count is the total number of words in the corpus.
_EMPTY_NGRAM = np.zeros(1, np.uint64)

_LOOKUP_SCHEMA = "block bigint, shard bigint, counts binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_words bigint, log_score double, n_by_order array<bigint>"
)


@dataclass(frozen=True)
class NgramLayout:
    """Hashing and partitioning settings for n-grams. Lookups must use the layout that the counts were built with.

    Attributes:
        order: maximum n-gram length in words. Words are lowercased runs of letters and digits.
        shard_bits: number of hash bits used for partitioning, giving ``2 ** shard_bits`` shards.
        block_bytes: bytes of text per block. N-grams are pre-aggregated per block before the shuffle.
    """

    order: int
    shard_bits: int
    block_bytes: int = 8 << 20

    @classmethod
    def fitting(cls, corpus: DataFrame, order: int = DEFAULT_ORDER) -> "NgramLayout":
        """Scan the corpus and return a layout with enough shards for its size and for the available cores."""
        cores = corpus.sparkSession.sparkContext.defaultParallelism
        return cls(
            order,
            math.ceil(
                math.log2(
                    max(
                        total_text_bytes(corpus) * order / _TEXT_BYTES_PER_SHARD,
                        4 * cores,
                    )
                )
            ),
        )

    @property
    def key_bits(self) -> int:
        """The number of bits in an n-gram hash. The leading bits identify its shard."""
        return min(64, self.shard_bits + _BITS_WITHIN_SHARD)

    def ngrams(self, words: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order from 1, yield a mask of words that end an n-gram in their document, and the n-gram hashes."""
        positions = local_indices(words.lengths)
        hashes = np.zeros(len(words.values), np.uint64)
        for context_length in range(self.order):
            hashes = combine_hashes(np.roll(hashes, 1), words.values)
            end_mask = positions >= context_length
            yield end_mask, hashes[end_mask] >> (64 - self.key_bits)

    def counted_ngrams(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes of all orders and their counts, starting with the empty n-gram."""
        hashes = np.concatenate(
            [_EMPTY_NGRAM, *(keys for _, keys in self.ngrams(words))]
        )
        hashes.sort()
        run_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        counts = np.diff(run_starts, append=len(hashes))
        counts[0] = len(words.values)
        return hashes[run_starts], counts


def count_ngrams(corpus: DataFrame, layout: NgramLayout) -> DataFrame:
    """Count all n-grams without pruning. Return one row per ``shard`` with its sorted hashes and counts, packed."""
    by_shard = _shard_ngrams(order_deterministically(corpus), layout).groupBy("shard")
    return by_shard.applyInArrow(
        _merge_shard_counts, "shard bigint, keys binary, counts binary"
    )


def score_with_counts(
    documents: DataFrame,
    counts: DataFrame,
    layout: NgramLayout,
    backoff: float = DEFAULT_BACKOFF,
) -> DataFrame:
    """Score documents against another corpus's ``count_ngrams`` result. See ``score_within_corpus`` for the output."""
    texts = order_deterministically(documents)
    joined = (
        _shard_ngrams(texts, layout).groupBy("shard").cogroup(counts.groupBy("shard"))
    )
    return _aggregate_scores(
        texts,
        joined.applyInArrow(_look_up_counts, _LOOKUP_SCHEMA),
        layout,
        backoff,
        leave_out=False,
    )


def score_within_corpus(
    documents: DataFrame,
    layout: NgramLayout | None = None,
    backoff: float = DEFAULT_BACKOFF,
) -> DataFrame:
    """Score each row against the n-gram counts of all other rows (leave-one-out).

    A word's score is the count of its longest known n-gram divided by the count of that n-gram's context, multiplied by
    ``backoff`` for each longer, unseen n-gram. An out-of-vocabulary word backs off once more, to 1 / (total words + 1).

    The result contains ``doc_id``, ``n_words``, ``log_score`` (the sum of the natural log scores), ``n_by_order`` (the
    number of words whose longest known n-gram has order 0, 1, ...) and ``perplexity``. Null texts and texts without
    words score 0 and have a null perplexity. Long texts are never truncated. Each row is a separate document, even with
    a null or duplicate id, so duplicates raise each other's scores. Other columns are ignored. Empty input produces an
    empty result.
    """
    texts = order_deterministically(documents)
    layout = layout or NgramLayout.fitting(documents)
    # Each shard's count table is built from the same n-grams that are joined to it, so both steps share one shuffle.
    by_shard = _shard_ngrams(texts, layout).groupBy("shard")
    lookups = by_shard.applyInArrow(
        lambda ngrams: _look_up_counts(ngrams, _merge_shard_counts(ngrams)),
        _LOOKUP_SCHEMA,
    )
    return _aggregate_scores(texts, lookups, layout, backoff, leave_out=True)


def _aggregate_scores(
    texts: DataFrame,
    lookups: DataFrame,
    layout: NgramLayout,
    backoff: float,
    leave_out: bool,
) -> DataFrame:
    def score_documents(block_words: pa.Table, block_lookups: pa.Table) -> pa.Table:
        """Score the documents for one block key. Identical blocks end up in the same group."""
        validate_block_consistency(len(block_words) > 0)
        _, first_indices = np.unique(
            block_lookups["shard"].to_numpy(), return_index=True
        )
        corpus_counts = unpack_varints(
            block_lookups["counts"].take(first_indices)
        ).values.view(np.int64)
        return pa.concat_tables(
            _score_block(
                row["doc_ids"].flatten(),
                _unpack_words(row),
                corpus_counts,
                layout,
                backoff,
                leave_out,
            )
            for row in block_words.to_batches(1)
        )

    by_block = (
        _words_by_block(texts, layout)
        .groupBy("block")
        .cogroup(lookups.groupBy("block"))
    )
    perplexity = F.exp(-F.try_divide("log_score", "n_words"))
    return by_block.applyInArrow(score_documents, _SCORE_SCHEMA).withColumn(
        "perplexity", perplexity
    )


def _hash_block_words(block: list[pa.RecordBatch]) -> Ragged:
    return Ragged.stacked(
        [word_hashes(page["text"], NOT_ALPHANUMERIC) for page in block]
    )


def _shard_ngrams(texts: DataFrame, layout: NgramLayout) -> DataFrame:
    """Pre-aggregate n-gram counts within each block, emitting one row per block and shard."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, layout.block_bytes):
            keys, counts = layout.counted_ngrams(_hash_block_words(block))
            shards, sizes = np.unique(
                keys >> (layout.key_bits - layout.shard_bits), return_counts=True
            )
            keys_by_shard = Ragged.from_lengths(keys, sizes)
            yield pa.record_batch(
                {
                    "shard": shards.view(np.int64),
                    "block": np.full(len(keys_by_shard), block_key(block)),
                    "keys": _delta_encode(keys_by_shard),
                    "counts": pack_varints(keys_by_shard.with_values(counts)),
                }
            )

    return texts.mapInArrow(
        explode, "shard bigint, block bigint, keys binary, counts binary"
    )


def _merge_shard_counts(ngrams: pa.Table) -> pa.Table:
    """Sum the per-block partial counts for one shard."""
    distinct_keys, inverse = np.unique(
        _delta_decode(ngrams["keys"]).values, return_inverse=True
    )
    keys = Ragged.from_lengths(distinct_keys, [len(distinct_keys)])
    counts = keys.with_values(
        np.bincount(inverse, unpack_varints(ngrams["counts"]).values)
    )
    return pa.table(
        {
            "shard": ngrams["shard"][:1],
            "keys": _delta_encode(keys),
            "counts": pack_varints(counts),
        }
    )


def _look_up_counts(asked: pa.Table, table: pa.Table) -> pa.Table:
    """Left join the requested n-grams to a shard's count table. Unmatched n-grams get a count of 0."""
    lookup_keys = _delta_decode(asked["keys"])
    counts = pa.array(unpack_varints(table["counts"]).values)
    indices = pc.index_in(
        lookup_keys.values, pa.array(_delta_decode(table["keys"]).values)
    )
    packed_counts = pack_varints(
        lookup_keys.with_values(counts.take(indices).fill_null(0).to_numpy())
    )
    return pa.table(
        {"block": asked["block"], "shard": asked["shard"], "counts": packed_counts}
    )


def _delta_encode(rows: Ragged) -> pa.Array:
    """Delta-encode each row and pack it as varints. Rows must be non-empty and in ascending order."""
    deltas = np.diff(rows.values, prepend=np.uint64(0))
    deltas[rows.offsets[:-1]] = rows.values[rows.offsets[:-1]]
    return pack_varints(rows.with_values(deltas))


def _delta_decode(column: pa.Array | pa.ChunkedArray) -> Ragged:
    deltas = unpack_varints(column)
    sums = np.cumsum(deltas.values)
    return deltas.with_values(
        sums - np.repeat((sums - deltas.values)[deltas.offsets[:-1]], deltas.lengths)
    )


def _words_by_block(texts: DataFrame, layout: NgramLayout) -> DataFrame:
    """Dictionary-encode each block into one row: distinct word hashes, most frequent first, and per-document indices."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, layout.block_bytes):
            words = _hash_block_words(block)
            encoded_words = pa.array(words.values).dictionary_encode()
            freq_order = np.argsort(-np.bincount(encoded_words.indices.to_numpy()))
            word_indices = pack_varints(
                words.with_values(
                    np.argsort(freq_order)[encoded_words.indices.to_numpy()]
                )
            )
            doc_ids = pa.concat_arrays([page["doc_id"] for page in block])
            offsets = [0, len(words)]
            yield pa.record_batch(
                {
                    "block": [block_key(block)],
                    "hashes": [
                        encoded_words.dictionary.to_numpy()[freq_order].tobytes()
                    ],
                    "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids),
                    "places": pa.ListArray.from_arrays(offsets, word_indices),
                }
            )

    return texts.mapInArrow(
        pack, "block bigint, hashes binary, doc_ids array<bigint>, places array<binary>"
    )


def _unpack_words(row: pa.RecordBatch) -> Ragged:
    word_indices = unpack_varints(row["places"].flatten())
    return word_indices.with_values(
        np.frombuffer(row["hashes"][0].as_py(), np.uint64)[word_indices.values]
    )


def _score_block(
    doc_ids: pa.Array,
    words: Ragged,
    corpus_counts: np.ndarray,
    layout: NgramLayout,
    backoff: float,
    leave_out: bool,
) -> pa.Table:
    """Score each document in a block, given the corpus counts of the block's distinct n-grams in ascending hash order."""
    lookup_keys = layout.counted_ngrams(words)[0]
    doc_indices = words.row_numbers()
    validate_block_consistency(len(lookup_keys) == len(corpus_counts))
    context_counts = corpus_counts[0] - leave_out * words.lengths[doc_indices]
    log_scores = -np.log(context_counts + 1)
    matched_orders = np.zeros(len(doc_indices), np.uint8)
    for order, (end_mask, keys) in enumerate(layout.ngrams(words), 1):
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.zeros(len(doc_indices), np.int64)
        counts[end_mask] = corpus_counts[np.searchsorted(lookup_keys, distinct_keys)][
            inverse
        ]
        if leave_out:
            counts[end_mask] -= _count_occurrences(
                doc_indices[end_mask] * len(distinct_keys) + inverse
            )
        matched = np.flatnonzero(np.minimum(counts, context_counts) > 0)
        log_scores[end_mask] += math.log(backoff)
        log_scores[matched], matched_orders[matched] = (
            np.log(counts[matched] / context_counts[matched]),
            order,
        )
        context_counts = np.roll(counts, 1)
    n_orders = layout.order + 1
    n_by_order = np.bincount(
        doc_indices * n_orders + matched_orders, minlength=len(words) * n_orders
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_words": words.lengths,
            "log_score": np.bincount(doc_indices, log_scores, len(words)).astype(
                np.float64
            ),
            "n_by_order": Ragged.from_lengths(
                n_by_order, np.full(len(words), n_orders)
            ).to_lists(),
        }
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
