"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABEL_SCHEMA = "doc_id bigint, quality int"
BENCHMARK_SCHEMA = "item_id bigint, text string"

SYLLABLES = "ta re mi on ser lu ka vin do pe an sho".split()

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    key _key _record size n_words score strength count node bucket rule verdict host token digest license secrets
    grade toxic kept row word draw share _share epoch weight _severity _cutoffs _winner _text quality target item_id
""".split()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty and very long texts, unusual characters, null and reused IDs, and a duplicate."""
    rng = random.Random(99)
    duplicate_row = (9007, random_text(rng, 70), "en", "a")
    return [
        (9000, None, None, None),
        (9001, "", "en", "a"),
        (9002, " \t\r\n\v\f", "en", None),
        (
            9003,
            "ÉCOLE École école İ \N{AIRPLANE DEPARTURE} a\x00b \x1c\u0085x",
            None,
            "é",
        ),
        (9004, random_text(rng, 170_000), "en", "b"),
        (None, random_text(rng, 60), "en", "a"),
        (None, random_text(rng, 61), "en", "b"),
        (9006, random_text(rng, 62), "en", "a"),
        (9006, random_text(rng, 63), "en", "b"),
        duplicate_row,
        duplicate_row,
        (-9008, "one", "en", "B"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    return table(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})
