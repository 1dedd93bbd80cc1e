"""64-bit hashing of words and word n-grams for a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from formline.llm.ragged import Ragged

# Word separator patterns (RE2 syntax).
WHITE_SPACE = r"[\s\x{85}\p{Z}]+"
NOT_ALPHANUMERIC = r"[^\p{L}\p{M}\p{N}]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def split_words(texts: pa.Array, separator: str) -> tuple[Ragged, pa.Array]:
    """Split texts into lowercase words, returning per-text word indices and the word list, which may have duplicates.

    Texts are first split on ASCII whitespace, which is fast. Only the distinct tokens are lowercased and split further.
    """
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), separator)
    words = parts.flatten()
    token_to_words = Ragged(np.arange(len(words)), parts.offsets.to_numpy()).where(
        pc.binary_length(words).to_numpy()
    )
    return (
        Ragged(encoded.indices.to_numpy(), tokens.offsets.to_numpy()).expand(
            token_to_words
        ),
        words,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def word_hashes(texts: pa.Array, separator: str) -> Ragged:
    """Return the hashes of each text's lowercased words, in order."""
    word_indices, words = split_words(texts, separator)
    return word_indices.with_values(hash_strings(words)[word_indices.values])


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Return the updated sequence hashes after appending one value to each sequence."""
    mixed = hashes * np.uint64(_GOLDEN_GAMMA)
    mixed += np.asarray(next_values).astype(np.uint64, copy=False)
    for shift, factor in ((30, _MIX_A), (27, _MIX_B)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed
