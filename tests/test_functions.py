"""Tests comparing column expressions with hand-calculated values and with Python and NumPy results."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paxwatch.functions import formatting, numbers, periods, text
from tests.builders import column, table

NARROW_SPACE = "\N{NARROW NO-BREAK SPACE}"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        input_df = table(spark, [(value,) for value in values], f"value {data_type}")
        return column(
            input_df.select(expression(F.col("value")).alias("result")), "result"
        )

    return evaluate_expression


def test_french_number_parses_valid_formats(evaluate):
    cases = {
        "1 234": 1234,
        f"1{NARROW_SPACE}234,5": 1234.5,
        "-3,5": -3.5,
        "1e3": 1000,
        "1,234": 1.234,
        "+,5": 0.5,
        "5,": 5,
        "\t12\n": 12,
        "1,5E+02": 150,
        "- 7": -7,
        "0" * 400 + "1": 1,
    }
    assert evaluate(numbers.french_number, cases) == list(cases.values())


def test_french_number_returns_null_for_invalid_input(evaluate):
    invalid_values = [
        "1.234,5",
        "1\N{NO-BREAK SPACE}234",
        "n.d.",
        "nan",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "",
        " ",
        "-",
        ",",
        "e5",
        "1e",
        "1e999",
        "9" * 400,
        "1\t2",
        "1\0",
        "--1",
        "\N{ARABIC-INDIC DIGIT ONE}",
        None,
    ]
    assert evaluate(numbers.french_number, invalid_values) == [None] * len(
        invalid_values
    )


@pytest.mark.parametrize("formula", [numbers.percent_change, numbers.rounded_growth])
def test_zero_base_returns_infinity_or_null_instead_of_nan(spark, formula):
    input_df = table(
        spark,
        [(5, 0), (-5, 0), (0, 0), (5, None), (None, 0), (150, 100)],
        "value double, base double",
    )
    result_df = input_df.select(formula(F.col("value"), F.col("base")).alias("pct"))
    assert column(result_df, "pct") == [math.inf, -math.inf, None, None, None, 50]


def test_rounding_matches_numpy_on_ties(evaluate):
    values = np.arange(-4000, 4001) / 200
    assert evaluate(
        lambda value: numbers.round_half_even(value, 2), values, "double"
    ) == list(values.round(2))


def test_period_requires_valid_yyyymm(evaluate):
    invalid_periods = [
        "202413",
        "202400",
        "000001",
        "2024-1",
        " 202401",
        "202401\n",
        "20240101",
        "+20241",
        "202402.0",
        "",
        None,
    ]
    assert evaluate(periods.period_start, ["202412", *invalid_periods]) == [
        dt.date(2024, 12, 1)
    ] + [None] * len(invalid_periods)
    assert evaluate(periods.is_valid_period, invalid_periods) == [False] * len(
        invalid_periods
    )


def test_title_case_matches_python(evaluate):
    rng = random.Random(1)
    names = [
        "ETATS-UNIS",
        "CÔTE D'IVOIRE",
        "THAÏLANDE",
        "A1B",
        "NON_RENSEIGNE",
        " ÎLE  (2E) ",
        "ΟΔΟΣ ΟΔΟΣ",
        "ßA",
        "",
    ]
    alphabet = "aZÉéœŒ -'_\n\"2\N{COMBINING ACUTE ACCENT}\N{AIRPLANE DEPARTURE}"
    names += ["".join(rng.choices(alphabet, k=12)) for _ in range(500)]
    assert evaluate(text.title_case, [*names, None]) == [
        name.title() for name in names
    ] + [None]


def test_title_case_changes_letters_only(evaluate):
    assert evaluate(text.title_case, ["aⅣb", "ⅳ@[`{Ⓐ"]) == ["AⅣB", "ⅳ@[`{Ⓐ"]


def test_case_folding_is_invariant_to_title_casing(evaluate):
    cased_letters = [
        letter
        for letter in map(chr, range(0x20000))
        if letter.lower() != letter.upper()
    ]
    names = [f"{letter}{letter} a{letter}" for letter in cased_letters]
    assert all(
        evaluate(
            lambda name: text.fold_case(name) == text.fold_case(text.title_case(name)),
            names,
        )
    )


def test_fold_spelling_strips_accents_and_punctuation_but_preserves_ligatures(evaluate):
    names = [
        "Côte-D'Or",
        "Co\N{COMBINING CIRCUMFLEX ACCENT}te d or",
        "Œuvre 2",
        "\N{LATIN SMALL LIGATURE FI}n",
        "--",
    ]
    assert evaluate(text.fold_spelling, names) == [
        "cotedor",
        "cotedor",
        "œuvre2",
        "\N{LATIN SMALL LIGATURE FI}n",
        "",
    ]


def test_signed_tenths_matches_python_on_ties_and_near_ties(evaluate):
    rng = random.Random(1)
    values = [step / 20 for step in range(-4000, 4001)] + [
        rng.uniform(-1, 1) * 10.0**power for power in range(-9, 40)
    ]
    values += [-0.0, -0.04, 1e15 + 0.25, 2.0**52 - 0.5, math.inf, -math.inf]
    assert evaluate(formatting.signed_tenths, [*values, None], "double") == [
        f"{v:+.1f}" for v in [*values, math.nan]
    ]


def test_spaced_thousands_truncates_and_groups_digits(evaluate):
    values = [13_478_650.9, -1234.9, 999, -0.5]
    assert evaluate(formatting.spaced_thousands, values, "double") == [
        "13 478 650",
        "-1 234",
        "999",
        "0",
    ]


def test_plain_number_round_trips_exactly(evaluate):
    values = [
        11_259_376.0,
        44.800000000000004,
        -3.0,
        1e-7,
        1e300,
        2.0**63,
        math.inf,
        -math.inf,
    ]
    formatted_values = evaluate(formatting.plain_number, values, "double")
    assert formatted_values[:3] == ["11259376", "44.800000000000004", "-3"]
    assert [float(formatted) for formatted in formatted_values] == values
