"""Licence detection by hashing normalised text, using only built-in Spark functions.

Copies of a licence differ in case, punctuation, layout, copyright lines and spelling. Normalisation removes those
differences, so an equi-join on the digest finds exact matches and rejects a text with even one changed word.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.llm.expressions import let, literal_table
from paxwatch.llm.license_texts import build_standard_license_texts
from paxwatch.storage.scratch import broadcast_if_small

# Equivalent spellings, based on the SPDX matching guidelines. Substring replacement also covers their longer forms.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?m)^[^\p{L}\p{N}\v]*?"
_COPYRIGHT_LINE = r"(?:copyright\h*(?:\(c\)|[©<\[{]|\d{4})|\(c\)\h*\d{4}|©).*(?:\R[^\p{L}\p{N}\v]*all rights reserved)?"
_LIST_MARKER = r"(?:\d{1,2}|[a-z])[.)](?=\h)"


def normalize_lines(text: Column) -> Column:
    """Reduce each line to lowercase letters and digits, strip copyright lines and list markers, and unify spelling."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    cleaned = F.regexp_replace(
        lowercased, f"{_LINE_START}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        cleaned = F.replace(cleaned, F.lit(variant), F.lit(canonical))
    alphanumeric = F.regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", "")
    return F.regexp_replace(alphanumeric, r"copyright(\n*)owner", "copyright$1holder")


def _digest(lines: Column) -> Column:
    return F.sha2(F.replace(lines, F.lit("\n")), 256)


def standard_licenses(spark: SparkSession) -> DataFrame:
    """Return common licence texts, notices and one-line statements in the columns ``license`` and ``text``."""
    return literal_table(
        spark, build_standard_license_texts(), "license string, text string"
    )


def license_digests(licenses: DataFrame) -> DataFrame:
    """Map each ``digest`` to one ``license``, the first by name on a tie. Empty texts and null names are dropped."""
    named_licenses = licenses.dropna(subset=["license"])
    digests = named_licenses.select(
        "license", _digest(normalize_lines(F.col("text"))).alias("digest")
    )
    deduplicated = digests.groupBy("digest").agg(F.min("license").alias("license"))
    return deduplicated.filter(F.col("digest") != _digest(F.lit("")))


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Match each full text, paragraph and line against known licences (``license``, ``text``).

    Returns ``doc_id``, the ``digest`` of the normalised text, the ``license`` matching the full text (or null), and
    the sorted ``licenses`` matched at any level. Empty texts never match. Rows are deduplicated by id (including
    null) and digest. Only digests are joined and shuffled, never texts.
    """

    def hash_segments(lines: Column) -> Column:
        segments = F.concat(F.split(lines, r"\n\n+"), F.split(lines, r"\n"))
        return F.array_distinct(
            F.transform(F.array_prepend(F.array_remove(segments, ""), lines), _digest)
        )

    hashed = docs.select(
        "doc_id", let(normalize_lines(F.col("text")), hash_segments).alias("digests")
    )
    segment_digests = hashed.select(
        "doc_id",
        F.col("digests")[0].alias("whole"),
        F.explode_outer("digests").alias("digest"),
    )
    joined = segment_digests.join(
        broadcast_if_small(license_digests(licenses)), "digest", "left"
    )
    is_full_text = F.col("digest") == F.col("whole")
    by_text = joined.filter(is_full_text | F.col("license").isNotNull()).groupBy(
        "doc_id", "whole"
    )
    return by_text.agg(
        F.max(F.when(is_full_text, F.col("license"))).alias("license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
    ).withColumnRenamed("whole", "digest")
