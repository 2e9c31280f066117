"""Grade toxicity with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector maps a text's sparse word counts to a latent severity score, and ordered thresholds divide
that scale into grades: P(grade above the k-th) = sigmoid(severity - threshold k).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.llm.rows import bounded_sample, unique_column_name
from paxwatch.llm.words import NON_ALPHANUMERIC, Words, as_lists, as_struct, map_texts
from paxwatch.storage.scratch import stage

_MIN_DOCUMENT_FREQUENCY = 2
_MIN_TREND_Z_SCORE = 3.0
_MIN_VARIANCE = 0.1
_TYPICAL_WORDS = 250
_TRAINING_STEPS = 600
_STEPS_PER_PRUNING = 100
_LEARNING_RATE = 1.5


@dataclass(frozen=True)
class SeverityModel:
    """Fitted parameters of the ordinal regression model.

    ``weights`` has one entry per word in ``words``, followed by one for the text length feature. ``thresholds`` are
    the ascending cut points between consecutive ``grades``.
    """

    words: tuple[str, ...]
    weights: tuple[float, ...]
    thresholds: tuple[float, ...]
    grades: tuple[int, ...]


def _build_sparse_features(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a COO matrix (rows, columns, values) of log-scaled word counts, with text length as the last feature."""
    words = Words.split(texts, NON_ALPHANUMERIC)
    n_features = len(vocabulary) + 1
    columns = words.places_in(vocabulary)[words.ids]
    indices = np.concatenate(
        [
            (words.rows * n_features + columns)[columns >= 0],
            np.arange(1, len(texts) + 1) * n_features - 1,
        ]
    )
    indices, counts = np.unique(indices, return_counts=True)
    rows, columns = np.divmod(indices, n_features)
    values = np.log1p(counts)
    values[columns == len(vocabulary)] = np.log1p(words.counts / _TYPICAL_WORDS)
    return rows, columns, values


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = Words.split(texts, NON_ALPHANUMERIC)
    vocab_size = max(len(words.vocabulary), 1)
    rows, word_ids = np.divmod(
        pc.unique(words.rows * vocab_size + words.ids).to_numpy(), vocab_size
    )
    return as_lists(
        words.vocabulary.take(word_ids), np.bincount(rows, minlength=len(texts))
    )


def sample_graded_examples(
    docs: DataFrame, grades: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` graded documents and materialize their ``doc_id``, ``text`` and ``grade``.

    Rows with a null id or grade are dropped. Duplicate ids are resolved by keeping the highest grade and the text
    that sorts last.
    """
    labels = (
        grades.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    sampled = docs.select("doc_id", "text").join(
        F.broadcast(bounded_sample(labels, ["doc_id"], max_rows)), "doc_id"
    )
    return stage(
        sampled.groupBy("doc_id", "grade").agg(F.max("text").alias("text")),
        "graded-examples",
    )


def compute_word_trends(examples: DataFrame) -> DataFrame:
    """Return ``word``, ``documents``, ``mean_grade`` and ``trend`` for words significantly associated with the grade.

    ``trend`` is the z-score at the threshold the word separates best, so words tied to a middle grade are detected
    too. It is positive when documents containing the word are graded higher than others of similar length.
    Stratifying by length is necessary because a long text is more likely to contain any given word.
    """
    bucketed = examples.withColumn(
        "band", F.floor(2 * F.log2(1 + F.coalesce(F.octet_length("text"), F.lit(0))))
    )
    bucket_counts = bucketed.groupBy("band", "grade").count().toArrow()
    buckets, grades, counts = (column.to_numpy() for column in bucket_counts.columns)
    z_scores = [F.lit(0.0)]
    for grade in np.unique(grades)[1:].tolist():
        base_rates = (np.bincount(buckets, counts * (grades >= grade)) + 0.5) / (
            np.bincount(buckets, counts) + 1
        )
        base_rate = F.lit(base_rates.tolist())[F.col("band").cast("int")]
        residual = F.count_if(F.col("grade") >= grade) - F.sum(base_rate)
        z_scores.append(
            residual / F.sqrt(F.sum(base_rate * (1 - base_rate)) + _MIN_VARIANCE)
        )
    strongest_z_score = F.array_max(
        F.array(*(F.struct(F.abs(z), z.alias("trend")) for z in z_scores))
    )["trend"]

    word_col = F.explode(
        map_texts(F.lower("text"), _distinct_words, "array<string>")
    ).alias("word")
    word_stats = (
        bucketed.select(word_col, "grade", "band")
        .groupBy("word")
        .agg(
            F.count("*").alias("documents"),
            F.avg("grade").alias("mean_grade"),
            strongest_z_score.alias("trend"),
        )
    )
    is_significant = (F.col("documents") >= _MIN_DOCUMENT_FREQUENCY) & (
        F.abs("trend") >= _MIN_TREND_Z_SCORE
    )
    return word_stats.filter(is_significant)


def select_predictive_words(examples: DataFrame, max_words: int) -> DataFrame:
    """Return the top ``max_words`` rows of :func:`compute_word_trends` by absolute ``trend``."""
    return (
        compute_word_trends(examples)
        .orderBy(F.abs("trend").desc(), "word")
        .limit(max_words)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to a COO matrix and zero-based labels using proximal AdaGrad with an L1 penalty.

    Features whose weights have shrunk to 0 are pruned periodically.
    """
    fraction_above = 1 - np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log((1 - fraction_above) / fraction_above)
    # Parameterize the thresholds as an unconstrained first value plus log increments, which keeps them ordered.
    params = np.concatenate(
        [
            np.zeros(n_features),
            initial_thresholds[:1],
            np.log(np.diff(initial_thresholds)),
        ]
    )
    l1_penalties = np.concatenate(
        [np.full(n_features, penalty), np.zeros(len(initial_thresholds))]
    )
    squared_grad_sum = np.ones(len(params))

    def unpack_params() -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features], np.cumsum(
            np.append(params[n_features], np.exp(params[n_features + 1 :]))
        )

    for step in range(1, _TRAINING_STEPS + 1):
        weights, thresholds = unpack_params()
        if step % _STEPS_PER_PRUNING == 0:
            rows, columns, values = [
                array[weights[columns] != 0] for array in (rows, columns, values)
            ]
        severity = np.bincount(rows, weights[columns] * values, len(labels))
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        cdf_lower = _sigmoid(bounds[labels] - severity)
        cdf_upper = _sigmoid(bounds[labels + 1] - severity)
        gap_term = 1 / np.expm1(np.diff(bounds))[labels]
        bound_grad = np.bincount(labels, cdf_lower + gap_term, len(bounds))
        bound_grad += np.bincount(labels + 1, cdf_upper - 1 - gap_term, len(bounds))
        increment_grad = np.cumsum(bound_grad[-2:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        grad = np.append(
            np.bincount(
                columns, (1 - cdf_upper - cdf_lower)[rows] * values, n_features
            ),
            increment_grad,
        )

        squared_grad_sum += grad**2
        step_size = _LEARNING_RATE / np.sqrt(squared_grad_sum)
        updated_params = params - step_size * grad
        params = np.sign(updated_params) * np.maximum(
            np.abs(updated_params) - step_size * l1_penalties, 0
        )
    return unpack_params()


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    max_rows: int = 40_000,
    max_words: int = 2000,
    penalty: float = 0.15,
) -> SeverityModel:
    """Train a severity model from a table of ``doc_id`` and ``grade`` labels.

    Grades are integers with any number of levels, where 0 means harmless. Training uses at most ``max_rows`` graded
    documents. The executors reduce each to its counts of at most ``max_words`` predictive words, and the driver
    collects that feature matrix rather than the texts. If all examples have the same grade, the model always
    predicts it. With no examples, it always predicts 0.
    """
    examples = sample_graded_examples(docs, grades, max_rows)
    vocabulary = (
        select_predictive_words(examples, max_words).toArrow()["word"].combine_chunks()
    )

    def featurize(texts: pa.Array) -> pa.Array:
        rows, columns, values = _build_sparse_features(texts, vocabulary)
        return as_lists(
            as_struct(column=columns.astype(np.int32), value=values), np.bincount(rows)
        )

    features = map_texts(
        F.lower("text"), featurize, "array<struct<column: int, value: double>>"
    )
    training_data = (
        examples.select("doc_id", "grade", features.alias("cells"))
        .toArrow()
        .sort_by("doc_id")
    )
    classes, labels = np.unique(training_data["grade"].to_numpy(), return_inverse=True)
    if len(classes) < 2:
        return SeverityModel((), (0.0,), (), tuple(classes.tolist()) or (0,))

    feature_lists = training_data["cells"].combine_chunks()
    rows, (columns, values) = (
        pc.list_parent_indices(feature_lists).to_numpy(),
        feature_lists.flatten().flatten(),
    )
    n_features = len(vocabulary) + 1
    weights, thresholds = fit_cumulative_link(
        rows, columns.to_numpy(), values.to_numpy(), labels, n_features, penalty
    )
    nonzero_indices = np.flatnonzero(weights[:-1])
    words = vocabulary.take(nonzero_indices).to_pylist()
    weights = np.append(weights[nonzero_indices], weights[-1])
    return SeverityModel(
        tuple(words),
        tuple(weights.tolist()),
        tuple(thresholds.tolist()),
        tuple(classes.tolist()),
    )


def _latent_severity(model: SeverityModel) -> Column:
    vocabulary = pa.array(model.words, pa.string())
    weights = np.array(model.weights)

    def score_texts(texts: pa.Array) -> pa.Array:
        rows, columns, values = _build_sparse_features(texts, vocabulary)
        return pa.array(
            np.bincount(rows, weights[columns] * values, len(texts)), pa.float64()
        )

    return map_texts(F.lower("text"), score_texts, "double")


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add the ``expected_severity``, ``grade``, ``toxic_probability`` and ``toxic`` columns.

    ``grade`` is the median of the predicted distribution, and ``toxic`` is true when it is above 0.
    ``toxic_probability`` is the probability of a grade above 0. Rows are scored independently, so no shuffle is
    needed. Empty text has a latent severity of 0.
    """
    latent_col = unique_column_name(docs, "severity")
    tail_probs = [
        F.lit(1.0),
        *(
            1 / (1 + F.exp(threshold - F.col(latent_col)))
            for threshold in model.thresholds
        ),
    ]
    grade_deltas = np.diff(model.grades, prepend=0).tolist()
    grade = sum(
        F.when(prob >= 0.5, delta).otherwise(0)
        for prob, delta in zip(tail_probs, grade_deltas)
    )
    output_cols = {
        "expected_severity": sum(
            prob * delta for prob, delta in zip(tail_probs, grade_deltas)
        ),
        "grade": grade,
        "toxic_probability": next(
            (prob for prob, g in zip(tail_probs, model.grades) if g > 0), F.lit(0.0)
        ),
        "toxic": grade > 0,
    }
    return (
        docs.withColumn(latent_col, _latent_severity(model))
        .withColumns(output_cols)
        .drop(latent_col)
    )
