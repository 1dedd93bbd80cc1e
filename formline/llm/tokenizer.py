"""Tokenization with a ``tokenizers`` file, encoding each distinct word only once per block."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from formline.llm.blocks import blocks
from formline.llm.ragged import Ragged, to_ragged_bytes
from formline.operators.checks import InputError

BLOCK_BYTES = 32 << 20
_CHUNKS_PER_CALL = 512

# Split patterns of public tokenizers. Their matches never cross the chunk boundaries of ``dictionary_encode_chunks``.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers that process each side of a chunk boundary independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def dictionary_encode_chunks(
    block: list[pa.RecordBatch],
) -> tuple[list[Ragged], pa.Array]:
    """Dictionary-encode a block's text chunks, returning the indices for each page and the shared dictionary.

    A chunk ends before a space followed by non-whitespace, and after an ASCII letter followed by an ASCII non-letter.
    Most chunks are therefore one word with its leading space.
    """
    chunks, offsets = zip(
        *(_split_into_chunks(page["text"]) for page in block), strict=True
    )
    encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
    indices = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(page) for page in chunks])[:-1]
    )
    return [
        Ragged(*page) for page in zip(indices, offsets, strict=True)
    ], encoded.dictionary.cast(pa.string())


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning all chunks and the index of each text's first chunk."""
    text_bytes = to_ragged_bytes(texts)
    data = text_bytes.values
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    allows_prefix_space = data > ord(" ")
    for lead_byte in _WHITESPACE_LEAD_BYTES:
        allows_prefix_space &= data != lead_byte
    allows_prefix_space[text_bytes.offsets[:-1][text_bytes.lengths > 0]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & allows_prefix_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_bytes.offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return Ragged(data, chunk_offsets).to_bytes(), np.searchsorted(
        chunk_offsets, text_bytes.offsets
    )


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer whose definition is read on the driver and serialized to the executors.

    ``end_id`` is appended to every document. No other special tokens are added, and special token strings in the input
    are encoded as ordinary text.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "DocumentTokenizer":
        """Load a tokenizer from a ``tokenizers`` JSON file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield each page of documents with its token ids as unsigned 32-bit integers."""
        tokenizer = None
        for block in blocks(batches, BLOCK_BYTES):
            tokenizer = tokenizer or self._load()
            if _supports_chunked_encoding(tokenizer):
                indices_by_page, chunks = dictionary_encode_chunks(block)
                chunk_token_ids = _encode_batch(tokenizer, chunks)
                encoded = (
                    indices.expand(chunk_token_ids) for indices in indices_by_page
                )
            else:
                encoded = (_encode_batch(tokenizer, page["text"]) for page in block)
            for page, ids in zip(block, encoded, strict=True):
                yield page, Ragged.from_lengths(
                    np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
                )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether encoding chunk by chunk is known to give the same ids. If not, texts must be encoded whole."""

    def get_steps(component: object, key: str) -> list[dict]:
        config = (
            json.loads(component.__getstate__()) if component is not None else {key: []}
        )
        return config.get(key, [config])

    normalizers = get_steps(tokenizer.normalizer, "normalizers")
    pre_tokenizers = get_steps(tokenizer.pre_tokenizer, "pretokenizers")
    if not pre_tokenizers or not all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    first, *rest = pre_tokenizers
    if first["type"] == "ByteLevel":
        return first["use_regex"] and not (
            first["add_prefix_space"] or normalizers or rest
        )
    return (
        first
        == {
            "type": "Split",
            "pattern": {"Regex": _WORD_END_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and all(step["type"] == "ByteLevel" for step in rest)
    )


def _encode_batch(tokenizer: Tokenizer, strings: pa.Array) -> Ragged:
    """Encode each string independently. Passing them as one pre-tokenized input avoids an ``Encoding`` per string."""
    ids = [np.empty(0, "<u4")]
    lengths = [np.empty(0, np.int64)]
    for start in range(0, len(strings), _CHUNKS_PER_CALL):
        batch = (
            strings.slice(start, _CHUNKS_PER_CALL)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, "<u4"))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return Ragged.from_lengths(np.concatenate(ids), np.concatenate(lengths))
