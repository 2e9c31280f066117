"""Column expressions for normalising place names and codes."""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTERS_OR_OTHERS = r"\p{L}+|\P{L}+"


def _capitalise_run(run: Column) -> Column:
    """Capitalise a run of letters. ``initcap`` is slow, so it is only used when the first letter is non-ASCII."""
    first_char = run.substr(1, 1)
    lower_code = F.ascii(run).bitwiseOR(0x20)
    capitalised = F.concat(F.upper(first_char), F.substr(F.lower(run), F.lit(2)))
    return (
        F.when(lower_code.between(ord("a"), ord("z")), capitalised)
        .when(first_char.rlike(r"\p{L}"), F.initcap(run))
        .otherwise(run)
    )


def title_case(text: Column) -> Column:
    """Capitalise every run of letters and leave all else as it is: ``Côte D'Ivoire``, ``Etats-Unis``.

    ``initcap`` alone starts a word only after a space.
    """
    return F.array_join(
        F.transform(
            F.regexp_extract_all(text, F.lit(_LETTERS_OR_OTHERS), 0), _capitalise_run
        ),
        "",
    )


def fold_case(text: Column) -> Column:
    """Return a cheap case-insensitive key that is the same for a text and its :func:`title_case`."""
    return F.upper(F.lower(text))


def relabel(code: Column, labels: Mapping[str, str]) -> Column:
    """Map codes to labels by exact match, leaving unmapped codes unchanged."""
    result = code
    for key, label in labels.items():
        result = F.when(code == key, label).otherwise(result)
    return result


def fold_spelling(text: Column) -> Column:
    """Normalise a name to lowercase letters and digits, stripping accents.

    Spark has no Unicode normalisation, so that step runs in a pandas UDF: apply this to distinct names only.
    """

    @F.pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD")

    return F.lower(F.regexp_replace(decompose(text), r"[^\p{L}\p{Nd}]+", ""))
