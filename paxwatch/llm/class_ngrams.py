"""Text scoring with a class-based bigram language model (Brown et al., 1992).

Each text is tokenised into words, with ASCII letters lowercased, followed by one end token. The model is

    P(token | previous token) = P(class of token | class of previous token) * P(token | class of token)

with additive smoothing of both factors, and one unknown word per class. Exchange clustering assigns each word that
occurs more than once to a class based on its own contexts. Singleton words are clustered in groups by suffix, which
is how classes are learned for out-of-vocabulary words. Word counts, bigrams and classes are distributed tables.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.llm.word_classes import (
    BOUNDARY,
    TILE_SCHEMA,
    Blocks,
    count_tiles,
    run_exchange_clustering,
    aggregate_contexts,
)
from paxwatch.llm.word_lookup import (
    ENDING_GROUPS,
    EncodedTexts,
    ending_groups,
    map_word_values,
)
from paxwatch.llm.words import Words, limit_arrow_batch_size, iter_text_chunks
from paxwatch.operators.ordering import with_row_number
from paxwatch.storage.scratch import release_unused, stage

# Clustering unit ids, in order: the boundary token, suffix groups, then repeated words by descending frequency.
_ENDING_UNIT_OFFSET = BOUNDARY + 1
_WORD_UNIT_OFFSET = _ENDING_UNIT_OFFSET + ENDING_GROUPS

_WORDS_PER_FLUSH = 1_000_000


@dataclass(frozen=True)
class ClassBigramModel:
    """A fitted class-based bigram model.

    ``vocabulary`` holds every training word with its ``count``, ``class`` and clustering ``unit``.
    ``ending_classes`` maps each suffix group to the class used for out-of-vocabulary words. ``transitions`` holds
    the class bigram counts and ``class_words`` the number of distinct words per class.
    """

    vocabulary: DataFrame
    ending_classes: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray
    smoothing: float
    words_in_memory: int

    @property
    def n_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return int(self.transitions.sum())

    @property
    def n_texts(self) -> int:
        """The number of training texts, which equals the number of end tokens."""
        return int(self.transitions[:, BOUNDARY].sum())

    def classes_of(self, texts: pa.Array) -> np.ndarray:
        """Return the class of each word in ``texts``, including out-of-vocabulary words."""
        words = Words.split(texts)
        query_words = pa.table(
            {"word": words.vocabulary, "place": np.arange(len(words.vocabulary))}
        )
        known_words = self.vocabulary.join(
            self.vocabulary.sparkSession.createDataFrame(query_words), "word"
        ).toArrow()
        classes = self.ending_classes[ending_groups(words)]
        classes[known_words["place"].to_numpy()] = known_words["class"].to_numpy()
        return classes[words.ids]

    def log_steps(self) -> np.ndarray:
        """Return log10(transition probability / emission denominator) for each pair of classes."""
        smoothed = self.transitions + self.smoothing
        emission_totals = self.transitions.sum(axis=0) + self.smoothing * (
            self.class_words + 1
        )
        emission_totals[BOUNDARY] = 1
        return np.log10(
            smoothed / smoothed.sum(axis=1, keepdims=True) / emission_totals
        )


def _is_frequent_word(n_words: int) -> Column:
    return F.col("unit").between(_WORD_UNIT_OFFSET, _WORD_UNIT_OFFSET + n_words - 1)


def _with_boundaries(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Insert ``BOUNDARY`` before, between and after the texts in a flat array of per-word values."""
    sequence = np.full(len(values) + len(lengths) + 1, BOUNDARY)
    sequence[
        np.arange(len(values)) + np.repeat(np.arange(len(lengths)), lengths) + 1
    ] = values
    return sequence


def _count_words(texts: DataFrame) -> DataFrame:
    def merge_counts(buffer: list[pa.Table]) -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(buffer).group_by(
            ["word", "ending"], use_threads=False
        )
        return by_word.aggregate([("n", "sum")]).to_batches(max_chunksize=1 << 16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for words in map(Words.split, iter_text_chunks(batch["text"])):
                columns = {
                    "word": words.vocabulary,
                    "ending": ending_groups(words),
                    "n": np.bincount(words.ids),
                }
                buffer.append(pa.table(columns))
                if sum(map(len, buffer)) >= _WORDS_PER_FLUSH:
                    yield from merge_counts(buffer)
                    buffer = []
        if buffer:
            yield from merge_counts(buffer)

    limit_arrow_batch_size()
    partial_counts = texts.mapInArrow(
        count_partition, "word string, ending long, n_sum long"
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("n_sum").alias("count"))


def _assign_unit_ids(counts: DataFrame) -> DataFrame:
    ranked = with_row_number(
        counts.filter(F.col("count") > 1).drop("ending"),
        "rank",
        [F.desc("count"), "word"],
    )
    repeated_words = ranked.select(
        "word", "count", (F.col("rank") - 1 + _WORD_UNIT_OFFSET).alias("unit")
    )
    return repeated_words.union(
        counts.filter(F.col("count") == 1).select(
            "word", "count", F.col("ending") + _ENDING_UNIT_OFFSET
        )
    )


def _count_bigrams(
    texts: DataFrame, units: DataFrame, blocks: Blocks, words_in_memory: int
) -> DataFrame:
    def count_partition(chunks: Iterator[EncodedTexts]) -> Iterator[pa.RecordBatch]:
        return count_tiles(
            (_with_boundaries(chunk.values, chunk.lengths) for chunk in chunks), blocks
        )

    repeated_words = units.filter(F.col("unit") >= _WORD_UNIT_OFFSET).withColumn(
        "value", F.col("unit")
    )
    docs = texts.withColumn("doc_id", F.lit(0))
    ending_units = np.arange(_ENDING_UNIT_OFFSET, _WORD_UNIT_OFFSET)
    return map_word_values(
        docs,
        repeated_words,
        _is_frequent_word(words_in_memory),
        ending_units,
        count_partition,
        TILE_SCHEMA,
    )


def fit_class_bigrams(
    docs: DataFrame,
    n_classes: int = 64,
    rounds: int = 8,
    smoothing: float = 0.5,
    words_in_memory: int = 100_000,
) -> ClassBigramModel:
    """Fit word classes and counts on every token of every row, in two passes over the texts.

    Words that occur more than once are clustered individually. ``words_in_memory`` limits the lookup table sent to
    the executors and does not affect the result. Duplicate rows are counted each time. If the input is empty, all
    tokens are out of vocabulary and equally likely.
    """
    if n_classes < 1 or smoothing <= 0:
        raise ValueError(
            "There must be at least one class, and smoothing must be positive"
        )
    texts = docs.select("text")
    units = stage(
        _assign_unit_ids(stage(_count_words(texts), "word-counts")), "word-units"
    )
    n_repeated, n_tokens = units.agg(
        F.count_if(F.col("unit") >= _WORD_UNIT_OFFSET), F.sum("count")
    ).first()
    blocks = Blocks.fitting(_WORD_UNIT_OFFSET + n_repeated, n_tokens or 0, n_classes)
    release_unused(docs.sparkSession)

    contexts = aggregate_contexts(
        _count_bigrams(texts, units, blocks, words_in_memory), blocks
    )
    classes, transitions = run_exchange_clustering(contexts, blocks, n_classes, rounds)
    del contexts

    vocabulary = stage(
        units.join(classes.toDF("unit", "class").hint("merge"), "unit"), "vocabulary"
    )
    endings = (
        classes.filter(
            F.col("word").between(_ENDING_UNIT_OFFSET, _WORD_UNIT_OFFSET - 1)
        )
        .toArrow()
        .sort_by("word")
    )
    class_sizes = vocabulary.groupBy("class").count().toArrow()
    class_words = np.bincount(
        class_sizes["class"].to_numpy(), class_sizes["count"].to_numpy(), n_classes + 1
    )
    release_unused(docs.sparkSession)
    ending_classes = endings["class"].to_numpy()
    return ClassBigramModel(
        vocabulary, ending_classes, transitions, class_words, smoothing, words_in_memory
    )


def _sum_logs(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Compute the per-text word counts and sums of log terms used for scoring."""
    log_steps = model.log_steps()
    smoothing = model.smoothing
    n_states = len(model.transitions)

    def sum_log_terms(chunks: Iterator[EncodedTexts]) -> Iterator[pa.RecordBatch]:
        for doc_ids, lengths, values in chunks:
            (counts, classes), doc_indices = np.divmod(values, n_states), np.arange(
                len(lengths)
            )
            sequence = _with_boundaries(classes, lengths)
            rows = np.repeat(doc_indices, lengths)
            columns = {
                "doc_id": doc_ids,
                "n_words": lengths,
                "n_known": np.bincount(rows[counts > 0], minlength=len(lengths)),
                "log_counts": np.bincount(
                    rows, np.log10(counts + 1), len(lengths)
                ).astype(np.float64),
                "log_smoothed": np.bincount(
                    rows, np.log10(counts + smoothing), len(lengths)
                ).astype(np.float64),
                "log_classes": np.bincount(
                    np.repeat(doc_indices, lengths + 1),
                    log_steps[sequence[:-1], sequence[1:]],
                ),
            }
            yield pa.record_batch(columns)

    lookup = model.vocabulary.withColumn(
        "value", F.col("count") * n_states + F.col("class")
    )
    schema = f"""doc_id {docs.schema["doc_id"].dataType.simpleString()}, n_words long, n_known long,
        log_counts double, log_smoothed double, log_classes double"""
    return map_word_values(
        docs,
        lookup,
        _is_frequent_word(model.words_in_memory),
        model.ending_classes,
        sum_log_terms,
        schema,
    )


def score_texts(docs: DataFrame, model: ClassBigramModel) -> DataFrame:
    """Score each text, returning one row per input row even if ids are null or duplicated.

    ``score`` is the log10 probability of the text and ``perplexity`` its per-token perplexity. ``base_score`` is
    the log10 probability under an add-one unigram baseline. ``n_known`` counts how many of the ``n_tokens`` were
    seen in training. An empty text consists of only the end token.

    Frequent words are looked up map-side, so the join that fetches the remaining counts has no hot keys.
    """
    n_tokens = F.col("n_words") + 1
    end_is_known = int(model.n_texts > 0)
    vocabulary_size = int(model.class_words.sum()) + end_is_known
    log_end = float(np.log10(model.n_texts + 1))
    log_total = float(np.log10(model.n_tokens + vocabulary_size + 1))
    score = F.col("log_classes") + F.col("log_smoothed")
    return _sum_logs(docs, model).select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + end_is_known).alias("n_known"),
        (F.col("log_counts") + log_end - n_tokens * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
