"""Exchange clustering: iteratively reassign words to classes to increase the likelihood of a class bigram model.

The distributed algorithm follows Uszkoreit and Brants (2008). In each round, the executors find the best class for
a subset of the words against fixed class counts, and all moves are then applied at once. Words are represented by
integer ids. Id 0 is the text boundary, and class 0 is reserved for it.

Words are partitioned round-robin into as many bounded-size blocks as needed. The class table has one row per block,
and the bigram table has one row (a tile) per pair of blocks. Both stay distributed; only the class transition counts
are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.llm.packing import iter_rows, pack, pack_counts, unpack, unpack_counts
from paxwatch.llm.words import splitmix64
from paxwatch.storage.scratch import broadcast_if_small, checkpoint

BOUNDARY = 0
TILE_SCHEMA = "tile long, steps binary, counts binary"

_CLASS_SCHEMA = "block long, classes binary"
_AFTER, _BEFORE = 0, 1
_MIN_GAIN = 1e-9
_BIGRAMS_PER_FLUSH = 4_000_000
_BIGRAMS_PER_TILE = 1 << 16
_CELLS_PER_BLOCK = 1 << 21


@dataclass(frozen=True)
class Blocks:
    """Block layout of the vocabulary, where ``word_id = slot * count + block``. The layout does not affect results."""

    count: int
    slots: int

    @classmethod
    def fitting(cls, n_words: int, n_tokens: int, n_classes: int) -> "Blocks":
        """Choose enough blocks to keep each tile and each block's word-by-class matrix small at any corpus size."""
        count = (
            max(
                n_words * n_classes // _CELLS_PER_BLOCK,
                math.isqrt(n_tokens // _BIGRAMS_PER_TILE),
            )
            + 1
        )
        slots = math.ceil(n_words / count)
        if (count * slots) ** 2 > np.iinfo(np.int64).max:
            raise OverflowError(
                f"The pairs of {n_words} words cannot be numbered in 64 bits"
            )
        return cls(count, slots)

    def words(self, block: int) -> np.ndarray:
        """Return the word id for each slot of ``block``."""
        return np.arange(self.slots) * self.count + block


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + delta) - _n_log_n(counts)


def _interaction_delta(
    counts: np.ndarray,
    row_delta: np.ndarray,
    col_delta: np.ndarray,
    self_loops: np.ndarray | int,
) -> np.ndarray:
    """Return the change in n log n from all three deltas combined, minus the separate row and column changes."""
    terms = np.broadcast_arrays(counts, row_delta, col_delta, self_loops)
    mask = (row_delta != 0) & (col_delta != 0) | (self_loops != 0)
    counts, row_delta, col_delta, self_loops = (term[mask] for term in terms)
    correction = np.zeros(mask.shape)
    correction[mask] = _n_log_n_delta(
        counts + row_delta, col_delta + self_loops
    ) - _n_log_n_delta(counts, col_delta)
    return correction


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    marginal_terms = (
        _n_log_n(transitions.sum(axis=0)).sum()
        + _n_log_n(transitions.sum(axis=1)).sum()
    )
    return float(_n_log_n(transitions).sum() - marginal_terms)


def compute_move_gains(
    transitions: np.ndarray,
    source: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gain of moving a word from class ``source`` to each class.

    ``after`` and ``before`` count the word's successors and predecessors by class, excluding the ``self_loops``
    times that it follows itself. For batched inputs with one row per word, the result also has one row per word.
    """
    shape = after.shape
    (source, self_loops), (after, before) = np.atleast_1d(
        source, self_loops
    ), np.atleast_2d(after, before)
    word_indices = np.arange(len(source))
    insertion_gain = np.zeros(after.shape)
    removal_gain = np.zeros(len(source))
    for counts, deltas, sign in [
        *zip(transitions.T, after.T, repeat(1)),
        *zip(transitions, before.T, repeat(1)),
        (transitions.sum(axis=1), after.sum(axis=1) + self_loops, -1),
        (transitions.sum(axis=0), before.sum(axis=1) + self_loops, -1),
    ]:
        rows = np.flatnonzero(deltas)
        unique_deltas, inverse = np.unique(deltas[rows], return_inverse=True)
        insertion_gain[rows] += (sign * _n_log_n_delta(counts, unique_deltas[:, None]))[
            inverse
        ]
        removal_gain[rows] += sign * _n_log_n_delta(counts[source[rows]], -deltas[rows])

    # Rows and columns were handled independently, so correct the four cells where source and target classes intersect.
    after_source = after[word_indices, source]
    before_source = before[word_indices, source]
    diagonal = transitions.diagonal()
    removal_gain += _interaction_delta(
        diagonal[source], -after_source, -before_source, -self_loops
    )
    insertion_gain += _interaction_delta(diagonal, after, before, self_loops[:, None])
    insertion_gain += _interaction_delta(
        transitions.T[source], after_source[:, None], -before, 0
    )
    insertion_gain += _interaction_delta(
        transitions[source], -after, before_source[:, None], 0
    )
    gains = insertion_gain + removal_gain[:, None]
    gains[word_indices, source] = 0
    return gains.reshape(shape)


def count_tiles(
    sequences: Iterator[np.ndarray], blocks: Blocks
) -> Iterator[pa.RecordBatch]:
    """Count the bigrams in one task's word id sequences and yield the partial counts as ``TILE_SCHEMA`` rows."""
    tile_size = blocks.slots**2

    def count_bigrams(buffer: list[np.ndarray]) -> pa.RecordBatch:
        bigram_keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        split_indices = np.flatnonzero(np.diff(bigram_keys // tile_size)) + 1
        tiles = zip(
            np.split(bigram_keys, split_indices), np.split(counts, split_indices)
        )
        rows = [
            {"tile": keys[0] // tile_size, **pack_counts(keys % tile_size, n)}
            for keys, n in tiles
        ]
        return pa.RecordBatch.from_pylist(rows)

    buffer = []
    for sequence in sequences:
        slot, block = np.divmod(sequence, blocks.count)
        buffer.append(
            (block[:-1] * blocks.count + block[1:]) * tile_size
            + slot[:-1] * blocks.slots
            + slot[1:]
        )
        if sum(map(len, buffer)) >= _BIGRAMS_PER_FLUSH:
            yield count_bigrams(buffer)
            buffer = []
    if any(map(len, buffer)):
        yield count_bigrams(buffer)


def aggregate_contexts(tiles: DataFrame, blocks: Blocks) -> DataFrame:
    """Sum the partial counts and checkpoint each tile under both of its blocks. ``other`` is the neighbours' block."""

    def merge_counts(partials: pa.Table) -> pa.Table:
        rows = partials.to_pylist()
        keys, counts = map(np.concatenate, zip(*map(unpack_counts, rows)))
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return pa.Table.from_pylist(
            [
                rows[0]
                | pack_counts(
                    unique_keys, np.bincount(inverse, counts).astype(np.int64)
                )
            ]
        )

    left_block = F.expr(f"tile div {blocks.count}")
    right_block = F.col("tile") % blocks.count
    both_sides = F.array(
        F.struct(
            left_block.alias("block"),
            right_block.alias("other"),
            F.lit(_AFTER).alias("side"),
        ),
        F.struct(
            right_block.alias("block"),
            left_block.alias("other"),
            F.lit(_BEFORE).alias("side"),
        ),
    )
    tiles_by_block = tiles.select(F.inline(both_sides), "steps", "counts").repartition(
        "block"
    )
    schema = "block long, other long, side long, steps binary, counts binary"
    return checkpoint(
        tiles_by_block.groupBy("block", "other", "side").applyInArrow(
            merge_counts, schema
        )
    )


def _init_classes(spark: SparkSession, blocks: Blocks, n_classes: int) -> DataFrame:
    def assign_round_robin(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            word_ids = blocks.words(row["id"])
            classes = np.where(
                word_ids == BOUNDARY, BOUNDARY, (word_ids - 1) % n_classes + 1
            )
            yield pa.record_batch({"block": [row["id"]], "classes": [pack(classes)]})

    return broadcast_if_small(
        spark.range(blocks.count).mapInArrow(assign_round_robin, _CLASS_SCHEMA)
    )


def _with_neighbour_classes(contexts: DataFrame, classes: DataFrame) -> DataFrame:
    return contexts.join(classes.toDF("other", "other_classes"), "other")


def _count_transitions(
    contexts: DataFrame, blocks: Blocks, classes: DataFrame, size: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros(size * size, np.int64)
        for tile in iter_rows(batches):
            keys, counts = unpack_counts(tile)
            left, right = np.divmod(keys, blocks.slots)
            np.add.at(
                matrix,
                unpack(tile["classes"])[left] * size
                + unpack(tile["other_classes"])[right],
                counts,
            )
        indices = np.flatnonzero(matrix)
        yield pa.record_batch({"cell": indices, "n": matrix[indices]})

    tiles = _with_neighbour_classes(
        contexts.filter(F.col("side") == _AFTER), classes
    ).join(classes, "block")
    totals = (
        tiles.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(
        totals["cell"].to_numpy(), totals["n"].to_numpy(), size * size
    ).reshape(size, size)


def _reassign_classes(
    contexts: DataFrame,
    blocks: Blocks,
    classes: DataFrame,
    transitions: np.ndarray,
    shard: int,
    n_shards: int,
) -> DataFrame:
    size = len(transitions)
    # A word's profile holds its neighbour counts by side and class, followed by its self-loop count.
    width = 2 * size + 1

    def build_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, tiles in groupby(iter_rows(batches), itemgetter("block")):
            word_ids = blocks.words(block)
            matrix = np.zeros(blocks.slots * width, np.int64)
            for tile in tiles:
                (keys, counts), side = unpack_counts(tile), tile["side"]
                bigram_slots = np.divmod(keys, blocks.slots)
                word_slots = bigram_slots[side]
                neighbour_slots = bigram_slots[1 - side]
                columns = (unpack(tile["other_classes"]) + side * size)[neighbour_slots]
                if tile["other"] == block:
                    columns[word_slots == neighbour_slots] = width - 1
                    counts[word_slots == neighbour_slots] *= side == _AFTER
                np.add.at(matrix, word_slots * width + columns, counts)
            matrix.reshape(-1, width)[
                (splitmix64(word_ids) % np.uint64(n_shards) != shard)
                | (word_ids == BOUNDARY)
            ] = 0
            indices = np.flatnonzero(matrix)
            yield pa.RecordBatch.from_pylist(
                [{"block": block, **pack_counts(indices, matrix[indices])}]
            )

    def assign_best_classes(group: pa.Table) -> pa.Table:
        matrix = np.zeros((blocks.slots, width))
        assignments = unpack(group["classes"].drop_null()[0].as_py())
        for indices, counts in map(
            unpack_counts, group.select(["steps", "counts"]).drop_null().to_pylist()
        ):
            matrix.ravel()[indices] += counts
        slots = np.flatnonzero(matrix.any(axis=1))
        gains = compute_move_gains(
            transitions,
            assignments[slots],
            matrix[slots, :size],
            matrix[slots, size:-1],
            matrix[slots, -1],
        )
        gains[:, BOUNDARY] = 0
        assignments[slots] = np.where(
            gains.max(axis=1) > _MIN_GAIN, gains.argmax(axis=1), assignments[slots]
        )
        return pa.table({"block": group["block"][:1], "classes": [pack(assignments)]})

    tiles = _with_neighbour_classes(contexts, classes).sortWithinPartitions("block")
    profiles = tiles.mapInArrow(
        build_profiles, "block long, steps binary, counts binary"
    )
    by_block = profiles.unionByName(classes, allowMissingColumns=True).groupBy("block")
    return broadcast_if_small(by_block.applyInArrow(assign_best_classes, _CLASS_SCHEMA))


def _unpack_classes(classes: DataFrame, blocks: Blocks) -> DataFrame:
    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            yield pa.record_batch(
                {"word": blocks.words(row["block"]), "class": unpack(row["classes"])}
            )

    return classes.mapInArrow(explode_blocks, "word long, class long")


def run_exchange_clustering(
    contexts: DataFrame, blocks: Blocks, n_classes: int, rounds: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the words in the output of :func:`aggregate_contexts` into classes 1 to ``n_classes``.

    Returns a DataFrame of ``word`` and ``class``, and the class transition counts. Moves that help individually can
    hurt when applied together. Such a round is rolled back and later rounds move fewer words, so the likelihood
    never decreases.
    """
    classes = _init_classes(contexts.sparkSession, blocks, n_classes)
    transitions = _count_transitions(contexts, blocks, classes, n_classes + 1)
    n_shards = 2
    for round_index in range(rounds):
        new_classes = _reassign_classes(
            contexts, blocks, classes, transitions, round_index % n_shards, n_shards
        )
        new_transitions = _count_transitions(
            contexts, blocks, new_classes, n_classes + 1
        )
        if log_likelihood(new_transitions) > log_likelihood(transitions):
            classes = new_classes
            transitions = new_transitions
        elif not np.array_equal(new_transitions, transitions):
            n_shards *= 2
    return _unpack_classes(classes, blocks), transitions
