"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each benchmark item is split into windows, each represented as a set of shingles with offsets. A passage containing
at least ``needed`` of a window's n shingles must contain one of its n - needed + 1 rarest, the window's prefix
(Chaudhuri et al., 2006), so only prefix shingles are joined. Length and position filters then prune most candidate
pairs, and the rest are verified word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxwatch.llm.rows import document_key, with_lookup, anti_join_documents
from paxwatch.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    as_lists,
    as_struct,
    map_texts,
    iter_text_chunks,
    positions_in_runs,
)
from paxwatch.storage.scratch import broadcast_if_small, stage

_FILTER_BITS_PER_SHINGLE = 256
_MAX_FILTER_BITS = 1 << 28
_CONTEXT_WORDS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class _ShingleFilter:
    """A Bloom filter of at most 32 MB that lets tasks drop most non-matching shingles before the join."""

    cells: np.ndarray
    widths: tuple[int, ...]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_ShingleFilter":
        n_shingles, widths = shingles.agg(
            F.count_distinct("shingle"), F.collect_set("width")
        ).first()
        n_bits = min(
            1 << (max(n_shingles, 1) * _FILTER_BITS_PER_SHINGLE).bit_length(),
            _MAX_FILTER_BITS,
        )
        hashes = F.array("shingle", F.shiftright("shingle", 32))
        bits = shingles.select(
            F.explode(F.transform(hashes, lambda h: h.bitwiseAND(n_bits - 1))).alias(
                "bit"
            )
        )
        mask = F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("mask")
        cell_masks = (
            bits.groupBy(F.shiftright("bit", 6).alias("cell")).agg(mask).toArrow()
        )
        cells = np.zeros(n_bits // 64, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
        return cls(cells, tuple(widths))

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self.cells[(hashes >> 6) & (len(self.cells) - 1)] >> (hashes & 63)
        ) & 1 == 1

    def search(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each shingle width, yield the starting word indices and hashes of the shingles that pass the filter."""
        for width in self.widths:
            hashes = words.shingle_hashes(width).view(np.int64)
            hit_indices = np.flatnonzero(
                self._is_set(hashes) & (words.remaining() >= width)
            )
            hit_indices = hit_indices[self._is_set(hashes[hit_indices] >> 32)]
            yield hit_indices, hashes[hit_indices]


def _window_shingles(
    benchmark: DataFrame, window_words: int | None, shingle_words: int
) -> DataFrame:
    """Return one row per shingle per window. An item shorter than a window or shingle forms a single one."""
    width = min(shingle_words, window_words or shingle_words)

    def split_and_shingle(texts: pa.Array) -> pa.Array:
        words = Words.split(texts, NON_ALPHANUMERIC)
        return as_struct(
            words=as_lists(words.vocabulary.take(words.ids), words.counts),
            shingles=as_lists(words.shingle_hashes(width).view(np.int64), words.counts),
        )

    parts = map_texts(
        "text", split_and_shingle, "struct<words: array<string>, shingles: array<long>>"
    )
    items = benchmark.select("item_id", parts.alias("parts")).select(
        "item_id", "parts.*"
    )
    window_size = F.least(F.size("words"), F.lit(window_words).cast("int"))
    starts = F.explode(
        F.when(window_size > 0, F.sequence(F.lit(1), F.size("words") - window_size + 1))
    )
    windows = items.withColumn("start", starts).select(
        F.col("item_id").cast("string"),
        F.slice("words", F.col("start"), window_size).alias("window"),
        F.slice(
            "shingles", F.col("start"), F.greatest(window_size - width + 1, F.lit(1))
        ).alias("shingles"),
    )
    shingles = windows.distinct().select(
        "item_id", "window", F.posexplode("shingles").alias("offset", "shingle")
    )
    return stage(
        shingles.withColumn("width", F.least(F.size("window"), F.lit(width))),
        "benchmark-shingles",
    )


def _select_prefix_shingles(
    docs: DataFrame, shingles: DataFrame, min_containment: float
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, omitting those that never occur and so cannot match."""
    bloom_filter = _ShingleFilter.of(shingles)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                for _, hashes in bloom_filter.search(
                    Words.split(texts, NON_ALPHANUMERIC)
                ):
                    yield pa.record_batch(
                        list(np.unique(hashes, return_counts=True)), ["shingle", "n"]
                    )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "shingle long, n long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("n").alias("occurrences"))
    window_spec = Window.partitionBy("item_id", "window")
    rarest_first = window_spec.orderBy(
        F.asc_nulls_first("occurrences"), "shingle", "offset"
    )
    n_shingles = F.size("window") - F.col("width") + 1
    min_overlap = F.greatest(F.ceil(F.round(n_shingles * min_containment, 9)), F.lit(1))
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(rarest_first)
    )
    prefixes = ranked.filter(
        (F.col("rank") <= n_shingles - min_overlap + 1)
        & F.col("occurrences").isNotNull()
    )
    return broadcast_if_small(
        prefixes.select(*shingles.columns, min_overlap.alias("needed"))
    )


def _build_probes(docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one null-shingle row per document, plus one row per candidate prefix shingle with its context words."""
    bloom_filter = _ShingleFilter.of(prefixes)
    max_window_size = prefixes.agg(F.max(F.size("window"))).first()[0] or 1
    keyed_docs = docs.select(document_key().alias("key"), "text")

    def build_probe_structs(
        words: Words, hit_indices: np.ndarray, hashes: np.ndarray
    ) -> pa.Array:
        text_starts = np.searchsorted(words.rows, words.rows[hit_indices])
        position = hit_indices - text_starts
        context_start = np.maximum(position - max_window_size + 1, 0)
        lengths = (
            np.minimum(
                position + max_window_size, words.counts[words.rows[hit_indices]]
            )
            - context_start
        )
        context_words = words.vocabulary.take(
            words.ids[
                np.repeat(text_starts + context_start, lengths)
                + positions_in_runs(lengths)
            ]
        )
        return as_struct(
            shingle=hashes,
            position=position,
            first=context_start,
            context=as_lists(context_words, lengths),
        )

    def probe_chunk(keys: pa.Array, words: Words) -> Iterator[pa.RecordBatch]:
        empty = np.zeros(0, np.int64)
        null_probes = pa.nulls(len(keys), build_probe_structs(words, empty, empty).type)
        yield pa.record_batch(
            {"key": keys, "n_words": words.counts, "probe": null_probes}
        )
        for hit_indices, hashes in bloom_filter.search(words):
            for batch_indices in np.array_split(
                np.arange(len(hit_indices)),
                1 + 2 * max_window_size * len(hit_indices) // _CONTEXT_WORDS_PER_BATCH,
            ):
                rows = words.rows[hit_indices[batch_indices]]
                probes = build_probe_structs(
                    words, hit_indices[batch_indices], hashes[batch_indices]
                )
                yield pa.record_batch(
                    {
                        "key": keys.take(rows),
                        "n_words": words.counts[rows],
                        "probe": probes,
                    }
                )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_chunks(batch["text"]):
                yield from probe_chunk(
                    batch["key"].slice(offset, len(texts)),
                    Words.split(texts, NON_ALPHANUMERIC),
                )
                offset += len(texts)

    schema = f"""key {keyed_docs.schema["key"].dataType.simpleString()}, n_words long,
        probe struct<shingle: long, position: long, first: long, context: array<string>>"""
    return stage(
        keyed_docs.mapInArrow(probe_partition, schema).select(
            "key", "n_words", "probe.*"
        ),
        "probes",
    )


def _find_match_spans(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    window_size = F.size("window")
    start = F.col("position") - F.col("offset")
    width = F.col("width")
    in_bounds = (window_size <= F.col("n_words")) & start.between(
        0, F.col("n_words") - window_size
    )

    def shingle_matches(window_pos: Column) -> Column:
        context_pos = (start - F.col("first") + window_pos).cast("int")
        return F.slice("context", context_pos, width) == F.slice(
            "window", window_pos, width
        )

    meets_containment = F.size(
        F.filter(F.sequence(F.lit(1), window_size - width + 1), shingle_matches)
    ) >= F.col("needed")
    matches = probes.join(prefixes, "shingle").filter(
        F.when(in_bounds, meets_containment)
    )
    return matches.select(
        "key",
        "item_id",
        F.struct(start.alias("start"), (start + window_size).alias("end")).alias(
            "span"
        ),
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans with a ``start`` and an exclusive ``end``."""
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = 13,
    shingle_words: int = 3,
    min_containment: float = 1.0,
    min_hit_percent: float = 5,
) -> DataFrame:
    """Find the words in each document that overlap with a benchmark item (``item_id``, ``text``).

    Texts are split on non-alphanumeric ASCII characters, and ASCII letters are lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if None. It matches any passage of equal length
    that has at least ``min_containment`` of its shingles at the same offsets. The default requires an exact match.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of matched words), their ``spans`` as word offsets, the
    matched ``items`` as sorted strings, ``contaminated`` (at least one word and ``min_hit_percent`` of all words
    match) and ``key`` (the ``document_key``). Texts and items without words never match. An item with a null id can
    match but is not listed in ``items``. Duplicate items count once, and duplicate rows get the same result.
    """
    if (
        not 0 < min_containment <= 1
        or shingle_words < 1
        or (window_words is not None and window_words < 1)
    ):
        raise ValueError(
            "Containment must be above 0 and at most 1, and windows and shingles need a word"
        )
    prefixes = _select_prefix_shingles(
        docs, _window_shingles(benchmark, window_words, shingle_words), min_containment
    )
    probes = _build_probes(docs, prefixes)
    hit_positions = F.transform(
        F.collect_set("span"), lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    hits = (
        _find_match_spans(probes, prefixes)
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("positions"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )
    summary = F.struct(
        F.size("positions").alias("n_hit"),
        _positions_to_spans(F.col("positions")).alias("spans"),
        "items",
    )
    doc_lengths = probes.filter(F.col("shingle").isNull()).select("key", "n_words")
    n_hit = F.coalesce("hit.n_hit", F.lit(0)).cast("long")
    return with_lookup(
        doc_lengths, F.col("key"), hits.select("key", summary), "hit"
    ).select(
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("hit.spans", F.array()).alias("spans"),
        F.coalesce("hit.items", F.array()).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
        "key",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    return anti_join_documents(
        docs,
        find_contamination(docs, benchmark)
        .filter("contaminated")
        .select("key")
        .distinct(),
    )
