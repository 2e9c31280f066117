"""Queries that run each corpus operator over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.llm import mixing, quality_rules, url_filters
from paxwatch.llm.class_ngrams import fit_class_bigrams, score_texts
from paxwatch.llm.decontamination import find_contamination
from paxwatch.llm.expressions import literal_table
from paxwatch.llm.licenses import scan_licenses, standard_licenses
from paxwatch.llm.near_duplicates import find_near_duplicates
from paxwatch.llm.quality_ranking import classify_quality
from paxwatch.llm.randomness import fit_randomness, generate_synthetic_samples
from paxwatch.llm.rows import in_fold
from paxwatch.llm.secret_scan import PATTERN_KINDS, RANDOM_KIND, scan_secrets
from paxwatch.llm.signals import with_counts
from paxwatch.sources.tables import read_table
from paxwatch.storage.scratch import stage

DOCUMENTS = "documents"
LABELS = "labels"
BENCHMARK = "benchmark"
PAGES = "pages"

SOURCE_WEIGHTS = (5, 2, 1)

# Site rules as (action, host, path).
SITES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def class_bigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log probability under a class bigram model trained on six sevenths of the documents."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    is_held_out = in_fold(2, of=7)
    model = fit_class_bigrams(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard licences that each document matches in full or declares, as a comma-separated list."""
    return scan_licenses(
        read_table(spark, data_dir, DOCUMENTS), standard_licenses(spark)
    ).select(
        "doc_id",
        "digest",
        F.col("license").alias("whole_text_license"),
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-gram overlaps with the benchmark, and summarise the matching items."""
    return find_contamination(
        read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and its results under the base rules and per-language calibrated cutoffs."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "lang", "text")
    doc_stats = stage(with_counts(docs).drop("text"), "text-counts")
    cutoffs = quality_rules.calibrate_cutoffs(
        doc_stats, read_table(spark, data_dir, LABELS)
    )
    return quality_rules.apply_rules(doc_stats, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, DOCUMENTS), threshold=0.85
    ).drop("key")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, returning counts by kind and spans formatted as ``kind:start:end``."""
    docs = read_table(spark, data_dir, DOCUMENTS)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(docs, fit_randomness(generate_synthetic_samples(docs))).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels of two thirds of the documents."""
    is_held_out = in_fold(1, of=3)
    train_labels = read_table(spark, data_dir, LABELS).filter(~is_held_out)
    scored = classify_quality(read_table(spark, data_dir, DOCUMENTS), train_labels)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, capped at three epochs."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, DOCUMENTS))
    return mixing.count_copies(
        sizes, mixing.plan_mix(sizes, mixing.cycle_weights(sizes, SOURCE_WEIGHTS))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest match in ``SITES`` (reported in ``rule``), falling back to the blocklist."""
    site_rules = url_filters.build_site_rules(
        literal_table(spark, SITES, "action string, host string, path string")
    )
    blocklist = url_filters.build_default_blocklist(spark).withColumn(
        "rule", F.lit(None)
    )
    classified = url_filters.apply_url_rules(
        read_table(spark, data_dir, PAGES), site_rules.unionByName(blocklist)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")
