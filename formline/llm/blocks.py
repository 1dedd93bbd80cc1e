"""Group documents into size-bounded batches.

A *page* is a small batch of documents that a task converts to arrays at once. A *block* is a sequence of pages that
share one vocabulary. Documents are never split, so a document larger than the page size gets its own page.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from formline.llm.ragged import to_ragged_bytes

PAGE_BYTES = 1 << 20


def pages(
    batches: Iterable[pa.RecordBatch], row_bytes: int = 16
) -> Iterator[pa.RecordBatch]:
    """Slice batches into pages of about ``PAGE_BYTES`` of ``text``, counting ``row_bytes`` of overhead per row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + row_bytes
        )
        start = 0
        while start < len(batch):
            limit = (cumulative_bytes[start - 1] if start else 0) + PAGE_BYTES
            stop = max(
                start + 1, int(np.searchsorted(cumulative_bytes, limit, side="right"))
            )
            yield batch.slice(start, stop - start)
            start = stop


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive pages into blocks of about ``block_bytes``."""
    block, size = [], 0
    for page in pages(batches):
        block.append(page)
        size += page.nbytes
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def block_key(block: list[pa.RecordBatch]) -> int:
    """Hash a block's content to a bigint key, so that lookup results only match the rows that requested them."""
    digest = xxhash.xxh3_64()
    for page in block:
        texts = to_ragged_bytes(page["text"])
        for buffer in (
            page["doc_id"].fill_null(0).to_numpy(),
            texts.offsets,
            texts.values,
        ):
            digest.update(buffer)
    return digest.intdigest() >> 1


def validate_block_consistency(is_consistent: bool) -> None:
    """Raise ``RuntimeError`` if two passes over the documents produced different blocks."""
    if not is_consistent:
        raise RuntimeError(
            "the documents differed between two passes; write them to a table and read that"
        )
