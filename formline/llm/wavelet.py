"""Token shard file format: a compressed wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Bit plane 0 holds the most significant bit of every token. Each subsequent plane holds the next bit, with the tokens
stably sorted by the previous bit. Rank (counting ones) maps a position to the next plane, and select (finding the n-th
one or zero) maps it back. A single copy of the tokens therefore supports random access, counts and occurrence lookups.

File layout (little-endian):

- header: magic bytes, document count, token count, plane count and bits per block;
- document ids (int64), then document end offsets (int64), then null flags for the ids (uint8);
- the number of ones in each block of each plane, then the compressed size of each block (uint32);
- the blocks, compressed independently with Zstandard so that a query reads only the blocks it needs.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from formline.llm.ragged import Ragged, group_indices

BLOCK_BITS = 1 << 16

_MAGIC = b"WAVELET1"
_HEADER_FORMAT = "<8sQQII"


def write_shard(
    file: BinaryIO, doc_ids: pa.Array, documents: Ragged, block_bits: int = BLOCK_BITS
) -> None:
    """Write tokenized documents to a shard file. Token ids must be non-negative."""
    max_token = int(documents.values.max(initial=1))
    tokens = documents.values.astype(np.min_scalar_type(max_token))
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    popcounts = []
    frames = []
    for shift in reversed(range(max_token.bit_length())):
        zero_chunks, one_chunks = [tokens[:0]], []
        for start in range(0, len(tokens), block_bits):
            block = tokens[start : start + block_bits]
            bits = (block & 1 << shift).astype(bool)
            zero_chunks.append(block.compress(~bits))
            one_chunks.append(block.compress(bits))
            frames.append(compressor.compress(np.packbits(bits, bitorder="little")))
        popcounts += map(len, one_chunks)
        np.concatenate(zero_chunks + one_chunks, out=tokens)
    file.write(
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(documents),
            len(tokens),
            max_token.bit_length(),
            block_bits,
        )
    )
    file.write(
        np.concatenate([doc_ids.fill_null(0).to_numpy(), documents.offsets[1:]])
        .astype("<i8")
        .tobytes()
    )
    file.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
    file.write(np.array([*popcounts, *map(len, frames)], "<u4").tobytes())
    file.writelines(frames)


class Shard:
    """Reader for an open shard file. Positions are relative to the shard's first token.

    Attributes:
        doc_ids: the document ids.
        doc_bounds: the start offset of each document, followed by the end offset of the last one.
    """

    def __init__(self, file: BinaryIO) -> None:
        header = file.read(struct.calcsize(_HEADER_FORMAT))
        if not header.startswith(_MAGIC):
            raise ValueError("not a token shard")
        _, n_documents, self._length, self._planes, self._block_bits = struct.unpack(
            _HEADER_FORMAT, header
        )
        ids, end_offsets = np.frombuffer(file.read(16 * n_documents), "<i8").reshape(
            2, n_documents
        )
        self.doc_ids = pa.array(ids, mask=np.frombuffer(file.read(n_documents), bool))
        self.doc_bounds = np.append(0, end_offsets)

        self._blocks = -(-self._length // self._block_bits)
        directory = np.frombuffer(
            file.read(8 * self._planes * self._blocks), "<u4"
        ).astype(np.int64)
        popcounts, frame_sizes = directory.reshape(2, self._planes, self._blocks)
        bits_before = np.minimum(
            np.arange(self._blocks + 1) * self._block_bits, self._length
        )
        self._ones_before = np.pad(np.cumsum(popcounts, axis=1), ((0, 0), (1, 0)))
        self._zeros_before = bits_before - self._ones_before
        self._frame_bounds = file.tell() + np.append(0, np.cumsum(frame_sizes))
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return self._length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        tokens = np.zeros(len(positions), np.int64)
        for plane in range(self._planes):
            ranks, next_ranks = np.split(
                self._rank(plane, np.concatenate([positions, positions + 1])), 2
            )
            tokens = 2 * tokens + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks,
                self._zeros_before[plane, -1] + ranks,
                positions - ranks,
            )
        return tokens

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, stop)``, reading at most two blocks per plane."""
        range_start, range_stop = self._descend(
            token, start, self._length if stop is None else stop
        )
        return int(range_stop - range_start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        positions = np.arange(*self._descend(token, 0, self._length))
        for shift, plane in enumerate(reversed(range(self._planes))):
            bit = token >> shift & 1
            positions = self._select(
                plane, bit, positions - bit * self._zeros_before[plane, -1]
            )
        return positions

    def documents(self) -> Ragged:
        """Decode all documents by inverting the stable sorts from the last plane to the first."""
        source, dest = np.zeros(
            (2, self._length), np.min_scalar_type((1 << self._planes) - 1)
        )
        for shift, plane in enumerate(reversed(range(self._planes))):
            zero_offsets = self._zeros_before[plane]
            one_offsets = zero_offsets[-1] + self._ones_before[plane]
            source[zero_offsets[-1] :] |= 1 << shift
            for block in range(self._blocks):
                bits = self._bits(plane, block)
                dest_view = dest[block * self._block_bits :]
                dest_view[np.flatnonzero(~bits)] = source[
                    zero_offsets[block] : zero_offsets[block + 1]
                ]
                dest_view[np.flatnonzero(bits)] = source[
                    one_offsets[block] : one_offsets[block + 1]
                ]
            source, dest = dest, source
        return Ragged(source, self.doc_bounds)

    def _descend(self, token: int, start: int, stop: int) -> np.ndarray:
        """Map the token's occurrences in ``[start, stop)`` to their contiguous range after the final sort."""
        if not 0 <= token < 1 << self._planes:
            return np.array([0, 0])
        bounds = np.array([start, stop])
        for plane, shift in enumerate(reversed(range(self._planes))):
            ranks = self._rank(plane, bounds)
            bounds = (
                self._zeros_before[plane, -1] + ranks
                if token >> shift & 1
                else bounds - ranks
            )
        return bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        blocks, offsets = np.divmod(positions, self._block_bits)
        ranks = self._ones_before[plane, blocks]
        unaligned = np.flatnonzero(offsets)
        for block, indices in group_indices(blocks[unaligned]):
            ranks[unaligned[indices]] += np.cumsum(self._bits(plane, block))[
                offsets[unaligned[indices]] - 1
            ]
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        prefix_counts = (self._ones_before if bit else self._zeros_before)[plane]
        positions = np.empty_like(ranks)
        for block, indices in group_indices(
            np.searchsorted(prefix_counts, ranks, side="right") - 1
        ):
            offsets = np.flatnonzero(self._bits(plane, block) == bit)
            positions[indices] = (
                block * self._block_bits
                + offsets[ranks[indices] - prefix_counts[block]]
            )
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        start, stop = self._frame_bounds[plane * self._blocks + block :][:2].tolist()
        self._file.seek(start)
        packed = np.frombuffer(
            self._decompressor.decompress(self._file.read(stop - start)), np.uint8
        )
        length = min(self._block_bits, self._length - block * self._block_bits)
        return np.unpackbits(packed, count=length, bitorder="little").view(bool)
