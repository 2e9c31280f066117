"""DuckDB SQL fragments for the ``sql`` modules, which provide a reference implementation of each query for tests."""

ROUTE = "segment_label, origin_zone, destination"
RAW_CELLS = "anmois, lsn_seg, lsn_1, lsn_2, lsn_2_cont, lsn_pax, lsn_peq, lsn_drt, lsn_frp, lsn_cie, lsn_obs"

VALID_PERIOD = "coalesce(regexp_full_match(anmois, '[0-9]{4}(0[1-9]|1[0-2])') AND anmois >= '0001', false)"
PERIOD_START = f"CASE WHEN {VALID_PERIOD} THEN TRY_CAST(anmois[1:4] || '-' || anmois[5:6] || '-01' AS DATE) END"


def parse_number_sql(column: str) -> str:
    """Return SQL that parses a French-formatted number."""
    text = f"replace(replace(replace({column}, chr(8239), ''), ' ', ''), ',', '.')"
    is_decimal = rf"regexp_full_match({text}, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')"
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"


def title(column: str) -> str:
    """Return SQL that capitalises every run of letters."""
    runs = rf"regexp_extract_all({column}, '\p{{L}}+|\P{{L}}+')"
    capitalised = r"CASE WHEN regexp_matches(run, '\p{L}') THEN upper(run[1]) || lower(run[2:]) ELSE run END"
    return f"coalesce(array_to_string(list_transform({runs}, lambda run: {capitalised}), ''), '')"


def _with_zero_base(formula: str, value: str, base: str) -> str:
    signed_infinity = f"sign({value}) * 'inf'::DOUBLE"
    return f"CASE WHEN {base} <> 0 THEN {formula} WHEN {base} = 0 AND {value} <> 0 THEN {signed_infinity} END"


def pct_change_sql(value: str, base: str) -> str:
    """Return SQL for the unrounded percentage change."""
    return _with_zero_base(f"({value} - {base}) / {base} * 100", value, base)


def growth_pct_sql(value: str, base: str) -> str:
    """Return SQL for percentage growth, rounded to two decimal places."""
    return _with_zero_base(
        f"round_even(({value} / {base} - 1) * 100 * 100, 0) / 100", value, base
    )


def format_thousands_sql(value: str) -> str:
    """Return SQL that formats a value as an integer with spaces as thousands separators."""
    return f"replace(format('{{:,}}', trunc({value})::BIGINT), ',', ' ')"


def count_if_sql(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"
