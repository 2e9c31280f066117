"""Detect and redact credentials using only built-in Spark functions.

Three regular expressions match known secret formats. Long tokens are also scored by the Markov models in
``randomness``, which detect keys regardless of format or context.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxwatch.llm.expressions import let, prefix_scan
from paxwatch.llm.randomness import RandomnessModel

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
_HEX = r"[0-9a-f]{32,}"
_LONG_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"

_MIN_VALUE_LENGTH = 8


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Return the spans of the ``pattern`` matches that contain a secret.

    ``secret_length`` returns the length of the secret suffix of a match, or null to discard the match. Spark does
    not expose match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + match["length"]
            ),
            operator.add,
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                F.lit(kind).alias("kind"),
                (end - match["length"]).alias("start"),
                end.alias("end"),
                (end - match["secret"]).alias("secret_start"),
            ),
        )
        has_secret = F.exists(matches, lambda match: match["secret"].isNotNull())
        return F.when(
            has_secret, F.filter(spans, lambda span: span["secret_start"].isNotNull())
        ).otherwise(F.array())

    def get_lengths(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("length"), secret_length(match).alias("secret")
        )

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), get_lengths),
        build_spans,
    )


def _assigned_value_length(match: Column) -> Column:
    length = F.length(F.regexp_extract(match, _ASSIGNMENT, 2))
    return F.when(length >= _MIN_VALUE_LENGTH, length)


def find_secret_spans(
    text: Column, model: RandomnessModel, min_evidence: float = 10.0
) -> Column:
    """Return the secrets in ``text`` as an array of (``kind``, ``start``, ``end``, ``secret_start``) structs.

    The kinds are:

    - ``assign``: a value of 8 or more characters assigned to a name such as ``password``.
    - ``access``: a cloud access key id.
    - ``hex``: a run of 32 or more hexadecimal digits.
    - ``random``: a token of 16 or more characters with a log-likelihood ratio of at least ``min_evidence``.

    Spans of different kinds may overlap. They are sorted by start, then by kind in the order above. Offsets are
    zero-based code point positions, and ``end`` is exclusive. ``secret_start`` equals ``start``, except in
    assignments, where it is the start of the value. Null text returns an empty array.
    """
    safe_text = F.coalesce(text, F.lit(""))

    def random_token_length(token: Column) -> Column:
        return F.when(model.evidence(token) >= min_evidence, F.length(token))

    spans = F.concat(
        _find_pattern_spans(safe_text, "assign", _ASSIGNMENT, _assigned_value_length),
        _find_pattern_spans(safe_text, "access", _ACCESS_KEY, F.length),
        _find_pattern_spans(safe_text, "hex", _HEX, F.length),
        _find_pattern_spans(safe_text, RANDOM_KIND, _LONG_TOKEN, random_token_length),
    )
    kind_order = F.lit([*PATTERN_KINDS, RANDOM_KIND])

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.array_position(kind_order, span["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each secret in ``text`` with ``mask``, merging overlapping or adjacent secrets into one."""

    def apply_mask(intervals: Column) -> Column:
        starts = intervals["start"]
        running_max_ends = prefix_scan(intervals["end"], F.greatest)
        gaps = F.zip_with(
            F.array_prepend(running_max_ends, 0),
            F.array_append(starts, F.length(text)),
            lambda start, end: F.struct(
                start.alias("start"), (end - start).alias("length")
            ),
        )
        unmasked = F.filter(
            gaps,
            lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == F.size(intervals)),
        )

        def extract_unmasked(chars: Column) -> Column:
            return F.transform(
                unmasked,
                lambda gap: F.array_join(
                    F.slice(chars, gap["start"] + 1, gap["length"]), ""
                ),
            )

        return F.when(
            F.size(intervals) > 0,
            F.array_join(let(F.split(text, ""), extract_unmasked), mask),
        ).otherwise(text)

    secrets = F.transform(
        spans,
        lambda span: F.struct(
            span["secret_start"].alias("start"), span["end"].alias("end")
        ),
    )
    return let(F.sort_array(secrets), apply_mask)


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_evidence: float = 10.0
) -> DataFrame:
    """Add a ``secrets`` column from :func:`find_secret_spans`. Rows are independent, so no shuffle is needed."""
    return docs.withColumn(
        "secrets", find_secret_spans(F.col("text"), model, min_evidence)
    )


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    mask: str = "[SECRET]",
    min_evidence: float = 10.0,
) -> DataFrame:
    """Mask every secret in the ``text`` column. Null texts and texts without secrets are left unchanged."""
    return docs.withColumn(
        "text",
        mask_spans(
            F.col("text"), find_secret_spans(F.col("text"), model, min_evidence), mask
        ),
    )
