"""Exact text statistics shared by the quality rules and the quality ranker."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.llm.rows import with_struct_fields
from paxwatch.llm.words import NON_ALPHANUMERIC, Words, as_struct, map_texts, factorize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_punctuation",
    "n_capitals",
    "n_digits",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)

_CHARACTER_KINDS = {
    # Count code points by skipping UTF-8 continuation bytes; each code point has exactly one leading byte.
    "word_chars": bytes(code for code in range(256) if not 0x80 <= code < 0xC0),
    "n_symbols": SYMBOLS,
    "n_punctuation": NON_ALPHANUMERIC,
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
}


def _count_repeats(words: Words) -> dict[str, np.ndarray]:
    """Count the distinct words and the words covered by repeated n-grams in each text.

    N-gram ids are built by factorizing one word at a time, so different n-grams never collide.
    """
    base = len(words.vocabulary) + 1
    ngram_ids = factorize(words.rows * base + words.ids)
    is_first_occurrence = np.diff(np.maximum.accumulate(ngram_ids), prepend=-1) > 0
    remaining = words.remaining()
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids = factorize(
            ngram_ids * base
            + np.where(remaining > offset, np.roll(words.ids, -offset) + 1, 0)
        )
    repeat_starts = np.flatnonzero(
        (np.bincount(ngram_ids)[ngram_ids] > 1) & (remaining >= REPEAT_WINDOW)
    )
    in_repeat = np.zeros(len(ngram_ids), np.bool_)
    for offset in range(REPEAT_WINDOW):
        in_repeat[repeat_starts + offset] = True
    return {
        "n_distinct_words": words.count(is_first_occurrence),
        "n_repeat_words": words.count(in_repeat),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    has_word = pc.greater(
        pc.binary_length(pc.ascii_ltrim_whitespace(line_lists.flatten())), 0
    )
    rows = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
    lines = line_lists.flatten().filter(has_word).dictionary_encode()
    base = len(lines.dictionary) + 1
    distinct_line_rows = (
        pc.unique(rows * base + lines.indices.to_numpy()).to_numpy() // base
    )
    n_lines = np.bincount(rows, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct_line_rows, minlength=len(texts)),
    }


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = Words.split(texts, fold_case=False)
    char_counts = {
        name: words.count_bytes(byte_set) for name, byte_set in _CHARACTER_KINDS.items()
    }
    return as_struct(
        n_words=words.counts,
        **char_counts,
        **_count_repeats(words),
        **_count_lines(texts),
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns. All counts are 0 for empty text.

    Words are split on ASCII whitespace and compared exactly. ``word_chars`` counts their code points.
    ``n_repeat_words`` counts the words covered by repeated trigrams, including the first occurrence.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    """
    fields = ", ".join(f"{name}: long" for name in COUNTS)
    return with_struct_fields(
        docs, map_texts("text", _compute_text_counts, f"struct<{fields}>")
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two count columns, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def signal_ratios() -> dict[str, Column]:
    """Return the counts as length-normalized ratios between 0 and 1."""
    return {
        "symbols": safe_ratio("n_symbols", "word_chars"),
        "punctuation": safe_ratio("n_punctuation", "word_chars"),
        "capitals": safe_ratio("n_capitals", "word_chars"),
        "digits": safe_ratio("n_digits", "word_chars"),
        "repeated_words": safe_ratio("n_repeat_words", "n_words"),
        "repeated_lines": safe_ratio("n_dup_lines", "n_lines"),
    }
