"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the labels and benchmark tables, and
processes the full output of the previous stage. All stages preserve their input columns, including any extra ones,
and the last adds ``epoch``. Null text is treated as empty, null ids and sources are treated as ordinary values, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.llm import mixing
from paxwatch.llm.decontamination import drop_contaminated
from paxwatch.llm.near_duplicates import drop_near_duplicates
from paxwatch.llm.quality_ranking import drop_low_quality
from paxwatch.llm.queries import BENCHMARK, DOCUMENTS, LABELS, SOURCE_WEIGHTS
from paxwatch.llm.randomness import fit_randomness, generate_synthetic_samples
from paxwatch.llm.rows import unique_column_name
from paxwatch.llm.secret_scan import redact_secrets
from paxwatch.sources.tables import read_table
from paxwatch.storage.scratch import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the pairwise quality ranker. Drops nothing unless both good and bad labels exist."""
    return drop_low_quality(docs, read_table(spark, data_dir, LABELS))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, data_dir, BENCHMARK))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, and update ``n_chars`` where the text changes."""
    original_text_col = unique_column_name(docs, "text")
    masked = redact_secrets(
        docs.withColumn(original_text_col, F.col("text")),
        fit_randomness(generate_synthetic_samples(docs)),
    )
    if "n_chars" in docs.columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_changed = F.col("text") != F.col(original_text_col)
        masked = masked.withColumn(
            "n_chars", F.when(is_changed, new_length).otherwise(F.col("n_chars"))
        )
    return masked.drop(original_text_col)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, preserving total size. ``epoch`` indexes a row's copies."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.sample_mix(
        docs, mixing.plan_mix(sizes, mixing.cycle_weights(sizes, SOURCE_WEIGHTS))
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``. Each result is written to shared storage and read back."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, data_dir), name)
    return docs
