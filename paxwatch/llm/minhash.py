"""Shingle sets and MinHash signatures for tensored locality-sensitive hashing (LSH).

Standard LSH banding computes k hashes for each of L tables. Tensoring (Andoni and Indyk, 2006) computes only m
half-keys of k / 2 hashes, and uses every pair of half-keys as a table key, so m is about sqrt(2L).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from paxwatch.llm.words import (
    Words,
    as_lists,
    as_struct,
    map_texts,
    factorize,
    lengths_to_offsets,
    splitmix64,
)

BITMAP_WORDS = 16


@dataclass(frozen=True)
class TensoredBanding:
    """LSH parameters: ``collections`` half-keys of ``hashes_each`` MinHash values.

    The defaults yield 276 tables of 8 hashes while computing only 96 hashes instead of 2,208.
    """

    collections: int = 24
    hashes_each: int = 4

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets match on fewer than two half-keys, and so share no table key."""
        match_prob = similarity**self.hashes_each
        return (1 - match_prob) ** self.collections + self.collections * match_prob * (
            1 - match_prob
        ) ** (self.collections - 1)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the number of hashes per text.

    A text with fewer than ``shingle_words`` words counts as a single shingle.
    """
    words = Words.split(texts)
    is_complete = (
        words.remaining() >= np.minimum(words.counts, shingle_words)[words.rows]
    )
    hashes = words.shingle_hashes(shingle_words)[is_complete]
    rows = words.rows[is_complete]
    codes = factorize(hashes + splitmix64(np.arange(len(texts)))[rows])
    is_first_occurrence = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return hashes[is_first_occurrence], np.bincount(
        rows[is_first_occurrence], minlength=len(texts)
    )


def sketch(text: Column | str, shingle_words: int, banding: TensoredBanding) -> Column:
    """Compute the ``size``, 128-bit ``digest`` and LSH half-keys (``halves``) of a text's shingle set."""

    def compute_batch(texts: pa.Array) -> pa.Array:
        shingles, sizes = _shingle_sets(texts, shingle_words)
        offsets = lengths_to_offsets(sizes)[:-1][sizes > 0]
        shingles_u32 = shingles.astype(np.uint32)
        digests = np.zeros((2, len(texts)), np.uint64)
        digests[:, sizes > 0] = [
            np.add.reduceat(shingles, offsets),
            np.add.reduceat(splitmix64(shingles), offsets),
        ]

        multipliers = splitmix64(
            np.arange(banding.collections * banding.hashes_each)
        ).astype(np.uint32) | np.uint32(1)
        signatures = np.stack(
            [
                np.minimum.reduceat(shingles_u32 * multiplier, offsets)
                for multiplier in multipliers
            ],
            axis=1,
        )
        half_keys = splitmix64(np.arange(banding.collections))
        for signature_slice in np.split(signatures, banding.hashes_each, axis=1):
            half_keys = splitmix64(half_keys + signature_slice)
        high, low = digests.view(np.int64)
        half_key_lists = as_lists(
            half_keys.ravel().view(np.int64), (sizes > 0) * banding.collections
        )
        return as_struct(
            size=sizes, digest=as_struct(high=high, low=low), halves=half_key_lists
        )

    return map_texts(
        text,
        compute_batch,
        "struct<size: long, digest: struct<high: long, low: long>, halves: array<long>>",
    )


def build_shingle_set(text: Column | str, shingle_words: int) -> Column:
    """Return a text's distinct ``shingles`` as 64-bit hashes, and an XOR ``bitmap`` in which each toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., 2017).
    """

    def compute_batch(texts: pa.Array) -> pa.Array:
        shingles, sizes = _shingle_sets(texts, shingle_words)
        n_bits = 64 * BITMAP_WORDS
        bit_indices = np.repeat(np.arange(len(texts)) * n_bits, sizes) + (
            shingles % np.uint64(n_bits)
        ).astype(np.int64)
        bitmaps = np.packbits(
            np.bincount(bit_indices, minlength=len(texts) * n_bits) % 2 == 1
        ).view(np.int64)
        return as_struct(
            shingles=as_lists(shingles.view(np.int64), sizes),
            bitmap=as_lists(bitmaps, np.full(len(texts), BITMAP_WORDS)),
        )

    return map_texts(
        text, compute_batch, "struct<shingles: array<long>, bitmap: array<long>>"
    )
