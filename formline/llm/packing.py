"""Pack documents into fixed-capacity training sequences, keeping them whole where possible.

Only documents longer than a sequence are split. Pieces are hash-partitioned into groups of bounded size, so each group
reflects the corpus's length distribution. Groups are bin-packed independently, using only the piece lengths.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.llm.bin_search import best_fit_decreasing, improve_by_swaps
from formline.llm.frames import alias_passthrough_columns, select_ids_and_texts
from formline.llm.ragged import Ragged, local_indices
from formline.llm.tokenizer import DocumentTokenizer
from formline.operators.checks import InputError, require_columns
from formline.workspace import materialize

SEQUENCE_TOKENS = 2048

# Each group rounds up to a whole number of sequences, which adds about 0.01% overhead at this size.
PIECES_PER_GROUP = 8192


def tokenize_and_split(
    documents: DataFrame, tokenizer: DocumentTokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document and split it into pieces of ``capacity`` tokens, the last of which may be shorter.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length`` and its
    token ``ids`` as little-endian uint32. A null or empty text yields one piece containing only the end token. Rows
    with null or duplicate IDs are processed normally. Other columns are ignored, and empty input produces empty output.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page, tokens in tokenizer.encode(batches):
            piece_counts = -(-tokens.lengths // capacity)
            row_indices = np.repeat(np.arange(len(page)), piece_counts)
            piece_indices = local_indices(piece_counts)
            lengths = np.minimum(
                tokens.lengths[row_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": page["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": Ragged.from_lengths(tokens.values, lengths).to_bytes(),
                }
            )

    return select_ids_and_texts(documents).mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack pieces by ``length``, assigning each a ``sequence_id`` and ``offset`` with no gaps between pieces.

    Duplicate rows are packed separately, and placement among equal-length pieces is arbitrary. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all others are preserved. Raises ``InputError`` if a length is null or not
    between 1 and ``capacity``. Empty input produces empty output.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        lengths = group["length"].to_numpy().tolist()
        bins = improve_by_swaps(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        members = Ragged.from_lengths(np.concatenate(bins), list(map(len, bins)))
        row_ids, sizes = (
            group[name].to_numpy()[members.values] for name in ("row", "length")
        )
        offsets = np.cumsum(sizes) - sizes
        bin_starts = members.offsets[members.row_numbers()]
        return pa.table(
            {
                "row": row_ids,
                "sequence_id": row_ids[bin_starts],
                "offset": offsets - offsets[bin_starts],
            }
        )

    require_columns(pieces, ["length"], "pieces")
    passthrough = alias_passthrough_columns(pieces, ["sequence_id", "offset"])
    length = F.col("length").cast("bigint").alias("length")
    indexed = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("row"), length, *passthrough.hidden
        )
    )
    n_pieces, n_valid = indexed.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise InputError(
            f"{n_pieces - n_valid} pieces have no length between 1 and {capacity}"
        )
    group_id = F.pmod(
        F.xxhash64("row"), F.lit(max(1, math.ceil(n_pieces / group_pieces)))
    ).alias("group")
    groups = indexed.select(group_id, "row", "length").groupBy("group")
    assignments = groups.applyInArrow(
        pack_group, "row bigint, sequence_id bigint, offset bigint"
    )
    return indexed.join(assignments, "row").select(
        *passthrough.restored, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` into one row per sequence, with ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
