"""Distinguish random strings from identifiers with two character-level Markov chains, using only Spark built-ins."""

import json
import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.llm.expressions import let, literal_table
from paxwatch.llm.rows import bounded_sample, document_key

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Alphabets commonly used for keys and tokens.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)

# Words commonly used in source code identifiers.
NAME_PARTS = """
    abstract access account adapter add address all api application array async attribute auth base batch block
    buffer build builder button by byte cache callback change channel check child class client close code column
    command component config connection container content context controller convert count create current data
    database date default delete dialog directory document element enable end entity error event exception execute
    factory field file filter find first folder for format frame from function get global group handler has header
    helper html http id image index info init input instance interface is item java json key label last layout length
    lib list listener load local lock log main manager map max message method min model module name network new next
    node null number object offset on open option order output page param parent parse path pool process project
    property provider proxy public query queue read record remove request resource response result row run schema
    select server service session set size socket source sql src start state status stream string system table task
    test text thread time timeout to type update url user util value version view window with worker write xml
""".split()

_STATES = len(ALPHABET) + 1
_SMOOTHING = 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each character transition, for random versus ordinary strings."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats. Positive values suggest a random string."""
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def _transitions(token: Column) -> Column:
    """Encode each character transition as an index. State 0 is both the start and any out-of-alphabet character."""

    def encode_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.coalesce(F.get(states, i - 1), F.lit(0)) * _STATES
            + state,
        )

    return let(
        F.transform(F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char)),
        encode_transitions,
    )


def fit_randomness(samples: DataFrame) -> RandomnessModel:
    """Fit the model by counting transitions in rows of ``token`` and ``is_random``, ignoring null and empty samples.

    Only the two transition count tables are collected to the driver, and their size is bounded by the alphabet.
    """
    valid_samples = samples.filter(
        (F.length("token") > 0) & F.col("is_random").isNotNull()
    )
    transitions = valid_samples.select(
        "is_random", F.explode(_transitions(F.col("token"))).alias("transition")
    )
    counts = {label: [_SMOOTHING] * _STATES**2 for label in (True, False)}
    for label, transition, count in (
        transitions.groupBy("is_random", "transition").count().collect()
    ):
        counts[label][transition] += count

    def compute_log_probs(table: list[float]) -> list[float]:
        totals = [
            sum(table[start : start + _STATES])
            for start in range(0, len(table), _STATES)
        ]
        return [
            math.log(count / totals[transition // _STATES])
            for transition, count in enumerate(table)
        ]

    log_prob_pairs = zip(
        compute_log_probs(counts[True]), compute_log_probs(counts[False])
    )
    return RandomnessModel(
        tuple(round(random - ordinary, 3) for random, ordinary in log_prob_pairs)
    )


def _random_string(seed: Column, alphabet: Column, length: Column) -> Column:
    def sample_char(position: Column) -> Column:
        return F.substr(
            alphabet,
            (F.pmod(F.xxhash64(seed, position), F.length(alphabet)) + 1).cast("int"),
            F.lit(1),
        )

    return F.array_join(F.transform(F.sequence(F.lit(1), length), sample_char), "")


def _generate_identifiers(word: Column, seed: Column) -> Column:
    """Generate identifiers in common naming styles from ``word``, with name parts and numbers chosen by ``seed``."""
    name_parts = F.split(F.lit(" ".join(NAME_PARTS)), " ")
    prefix, suffix = (
        name_parts[
            F.pmod(F.xxhash64(word, seed, F.lit(salt)), len(NAME_PARTS)).cast("int")
        ]
        for salt in (0, 1)
    )
    number = F.pmod(F.xxhash64(seed, word), 10**12).cast("string")
    return F.array(
        word,
        F.upper(word),
        F.concat(prefix, F.initcap(word), F.initcap(suffix)),
        F.concat(prefix, word, suffix),
        F.concat_ws("_", prefix, word, suffix),
        F.upper(F.concat_ws("_", suffix, word)),
        F.concat(F.lit("/"), prefix, F.lit("/"), word, F.lit("-"), suffix),
        F.when(seed % 4 == 0, number),
        F.when(
            seed % 8 == 1,
            F.concat_ws(
                "-", word, number.substr(1, 4), number.substr(5, 2), number.substr(7, 2)
            ),
        ),
        F.when(
            seed % 8 == 2,
            F.concat(
                word,
                number.substr(1, 2),
                F.lit("_"),
                suffix,
                F.lit("_"),
                number.substr(3, 4),
            ),
        ),
    )


def generate_synthetic_samples(
    docs: DataFrame,
    max_documents: int = 2000,
    max_words: int = 10_000,
    n_random: int = 14_000,
) -> DataFrame:
    """Generate labelled samples for teams that have none, since real secrets should not be stored as training data.

    Random strings are drawn from ``KEY_ALPHABETS``. Ordinary strings are identifiers built from ``NAME_PARTS`` and
    up to ``max_words`` alphabetic words sampled from up to ``max_documents`` documents, so the model learns the
    languages of the corpus.
    """
    spark, seed = docs.sparkSession, F.col("id")
    alphabet = F.lit(list(KEY_ALPHABETS))[(seed % len(KEY_ALPHABETS)).cast("int")]
    random_tokens = spark.range(n_random).select(
        _random_string(seed, alphabet, 16 + seed % 33).alias("token")
    )

    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"), [document_key()], max_documents
    )
    word_matches = F.regexp_extract_all(
        "text", F.lit(r"(?<![\w+/=-])[A-Za-z][a-z]{1,29}(?![\w+/=-])"), 0
    )
    vocabulary = (
        sampled_docs.select(F.explode(word_matches).alias("word"))
        .select(F.lower("word").alias("word"))
        .distinct()
    )
    sampled_words = (
        vocabulary.withColumn("id", F.shiftrightunsigned(F.xxhash64("word"), 1))
        .orderBy("id")
        .limit(max_words)
    )
    name_parts = literal_table(spark, [(word,) for word in NAME_PARTS], "word string")
    words = sampled_words.union(
        name_parts.withColumn("id", F.explode(F.sequence(F.lit(0), F.lit(15))))
    )
    identifiers = words.select(
        F.explode(_generate_identifiers(F.col("word"), seed)).alias("token")
    ).dropna()
    return random_tokens.withColumn("is_random", F.lit(True)).union(
        identifiers.withColumn("is_random", F.lit(False))
    )
