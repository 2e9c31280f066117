"""Vectorised tokenisation of text batches within a task, without creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Word separator byte sets. All are ASCII, so multi-byte characters are never split.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "4m"
_PIECE_BYTES = 1 << 20
_POSITION_FACTOR = 0x9E3779B97F4A7C15


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(_POSITION_FACTOR)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run: lengths 2, 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes, in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _build_byte_mask_table(byte_set: bytes) -> bytes:
    return bytes(code in byte_set for code in range(256))


def _bytes_and_offsets(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    binary_array = strings.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, binary_array.offset * 8
    )
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts.

    ``ids`` holds each word's index in ``vocabulary`` and ``rows`` the row index of its text; ``counts`` holds the
    number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, fold_case: bool = True
    ) -> "Words":
        """Tokenise texts into maximal runs of non-separator bytes. ``fold_case`` lowercases ASCII letters only."""
        content, offsets = _bytes_and_offsets(texts)
        is_word_byte = ~np.frombuffer(
            content.translate(_build_byte_mask_table(separators)), np.bool_
        )
        continues_word = np.zeros(len(is_word_byte) + 1, np.bool_)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:])

        word_bytes = content.translate(
            bytes(range(256)).lower() if fold_case else None, separators
        )
        word_offsets = lengths_to_offsets(ends + 1 - starts).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
        )
        encoded = words.dictionary_encode()
        counts = np.diff(np.searchsorted(starts, offsets))
        ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary, ids, np.repeat(np.arange(len(counts)), counts), counts
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.rows, values, len(self.counts)).astype(np.float64)

    def count(self, selector: np.ndarray) -> np.ndarray:
        """Count the words in each text selected by a boolean mask or index array."""
        return np.bincount(self.rows[selector], minlength=len(self.counts))

    def count_bytes(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes in each text's words that belong to ``byte_set``."""
        content, offsets = _bytes_and_offsets(self.vocabulary)
        mask = np.frombuffer(
            content.translate(_build_byte_mask_table(byte_set)), np.uint8
        )
        return self.total(
            np.add.reduceat(mask, offsets[:-1], dtype=np.float64)[self.ids]
        ).astype(np.int64)

    def places_in(self, lookup_words: pa.Array) -> np.ndarray:
        """Return each vocabulary entry's index in ``lookup_words`` (which must be distinct), or -1 if absent."""
        vocab_ids = pc.index_in(lookup_words, self.vocabulary).fill_null(-1).to_numpy()
        indices = np.full(len(self.vocabulary), -1)
        indices[vocab_ids[vocab_ids >= 0]] = np.flatnonzero(vocab_ids >= 0)
        return indices

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.counts[self.rows] - positions_in_runs(self.counts)

    def vocabulary_hashes(self, suffix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry or its suffix. Hashes are deterministic across tasks."""
        content, offsets = _bytes_and_offsets(self.vocabulary)
        positions_from_end = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(content)
        )
        byte_hashes = splitmix64(
            positions_from_end * 256 + np.frombuffer(content, np.uint8)
        )
        if suffix_bytes is not None:
            byte_hashes[positions_from_end > suffix_bytes] = 0
        return splitmix64(np.add.reduceat(byte_hashes, offsets[:-1]))

    def shingle_hashes(self, size: int) -> np.ndarray:
        """Return a 64-bit hash of the ``size``-word shingle starting at each word, truncated at the end of its text."""
        hashes = self.vocabulary_hashes()[self.ids]
        remaining = self.remaining()
        shingles = hashes.copy()
        for shift in range(1, min(size, len(hashes))):
            factor = np.uint64(pow(_POSITION_FACTOR, shift, 1 << 64))
            shingles[:-shift] += hashes[shift:] * factor * (remaining[:-shift] > shift)
        return splitmix64(shingles)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch on row boundaries into chunks of about 1 MB to keep intermediate arrays small."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // _PIECE_BYTES)) + 1),
        len(texts),
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def limit_arrow_batch_size() -> None:
    """Cap the Arrow batch size unless already configured, since several copies of each batch are held off-heap."""
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_SIZE)


def map_texts(
    text_col: Column | str, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply a vectorised function as a scalar Arrow UDF. Only the text column is serialised to Python."""
    limit_arrow_batch_size()

    @F.arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in iter_text_chunks(texts)])

    return apply_kernel(text_col)
