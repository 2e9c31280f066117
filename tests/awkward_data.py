"""A small synthetic dataset of edge cases: ties, zeros, gaps, duplicates, nulls and labels with special characters."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from paxwatch import schemas
from paxwatch.sources import tables
from tests.builders import arrow_table, csv_text, month, record, zip_bytes

_SCHEMAS = {
    tables.RAW: schemas.RAW_SCHEMA,
    tables.DELIVERIES: schemas.DELIVERY_SCHEMA,
    tables.CORRECTIONS: schemas.CORRECTION_SCHEMA,
    tables.ARCHIVES: "archive_id bigint, archive_name string, content binary",
    tables.RULES: "rule_id bigint, rule_name string, min_volume double, yoy_limit double, gap_limit double",
    tables.REVIEWS: "review_id bigint, reviewed_at timestamp_ntz, anmois string, lsn_seg string, lsn_1 string, "
    "lsn_2 string, incident boolean, remark string",
}

_DESTINATIONS = [
    "CÔTE D'OR",
    "COTE D'OR",
    "CO\N{COMBINING CIRCUMFLEX ACCENT}TE D'OR",
    " CÔTE-D'OR ",
    "côte d'or",
    None,
    "",
    "---",
    'LE "CAP", SUD; EST',
    "DEUX\r\nLIGNES",
    "BARRE\\",
    "ŒUVRE 2E",
    "\N{AIRPLANE DEPARTURE}",
    "\N{FULLWIDTH TILDE}",
    "NULL",
    "#1",
    "NON_RENSEIGNE",
]
_SEGMENT_MONTHS = {
    "INTL": 96,
    "NAT": 96,
    "International": 96,
    "Tous": 90,
    "": 96,
    "OLD": 11,
}
_PASSENGERS = [
    "0",
    "16 000",
    "19999,5",
    "20 000",
    "20000",
    "25 000",
    "25 000",
    "30000",
    "4E4",
    "-500",
    "n.d.",
    None,
]
_BAD_PERIODS = [None, "", "202413", "000001", "202401\n", "+20241", "2024-1"]


def _generate_raw_records(rng: random.Random) -> list[dict]:
    records = [record("000101"), record("150006")]
    for destination in _DESTINATIONS * 2:
        segment = rng.choice(["INTL", "INTL", *_SEGMENT_MONTHS])
        route = {
            "lsn_seg": segment,
            "lsn_1": rng.choice(["MÉTROPOLE", "Metropole", None, ""]),
            "lsn_2": destination,
        }
        gap_rate = rng.choice([0, 0, 0.1, 0.6])
        for offset in range(_SEGMENT_MONTHS[segment]):
            for _ in range(0 if rng.random() < gap_rate else rng.choice([1, 1, 1, 2])):
                fields = {
                    "lsn_2_cont": rng.choice(["BORÉE"] * 12 + ["AUSTRE", None]),
                    "lsn_drt": rng.choice(["0", "100", "125", "160", "1e999", None]),
                    "lsn_cie": rng.choice(["QA", "QB", None]),
                    "lsn_obs": rng.choice([None] * 9 + ["", 'a "b"\nc\\']),
                    "source_file": rng.choice(
                        ["north/a.csv", "north/b/c.csv", "south"]
                    ),
                }
                records.append(
                    record(
                        f"{month(offset, '201801'):%Y%m}",
                        rng.choice(_PASSENGERS),
                        **route,
                        **fields,
                    )
                )
    total_fields = {"lsn_seg": None, "lsn_1": "_TOTAL", "lsn_2": "_TOTAL"}
    overrides = [
        {},
        total_fields,
        total_fields | {"source_file": "east/a.csv"},
        {"lsn_2": "_AUTRES"},
        {"lsn_seg": "NON_RENSEIGNE"},
    ]
    overrides += [{"anmois": period} for period in _BAD_PERIODS]
    records += [
        row | override for override in overrides for row in rng.sample(records, 25)
    ]
    rng.shuffle(records)
    return records


def _random_timestamp(rng: random.Random) -> dt.datetime:
    """Pick from a small set of timestamps to produce frequent ties and values on half-year boundaries."""
    return dt.datetime(
        rng.choice([2023, 2024, 2025]), rng.choice([1, 7]), 1, rng.choice([0, 23])
    )


def _generate_file_text(rng: random.Random, records: list[dict]) -> str:
    headers = rng.sample(
        list(schemas.RAW_HEADERS.values()), rng.choice([10, 11, 11, 11])
    ) + rng.choice([[], ["LOT"]])
    line_ending = rng.choice(["\n", "\r\n"])
    text = csv_text(rng.sample(records, rng.choice([0, 15, 20])), headers, line_ending)
    return (
        rng.choice(["", "\N{BYTE ORDER MARK}", line_ending])
        + text
        + rng.choice(["", line_ending, "202401;INTL"])
    )


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    raw = _generate_raw_records(rng)
    targets = rng.sample(raw, 150) + [
        record("202512", lsn_2="NOUVELLE"),
        record("202601", 50_000),
    ]
    delays = [
        dt.timedelta(seconds=seconds) for seconds in (-0.5, 0, 86_400.5, 86_401, 2e7)
    ]
    corrections = [
        rng.choice(targets)
        | {
            "correction_id": correction_id,
            "issued_at": (issued_at := _random_timestamp(rng)),
            "received_at": issued_at + rng.choice(delays),
        }
        | {
            "change_kind": rng.choice(["SET"] * 5 + ["DELETE", "set", None]),
            "lsn_pax": rng.choice(_PASSENGERS),
        }
        for correction_id in range(-10, 400)
    ]
    texts = ["", "\N{BYTE ORDER MARK}", "a,b\n1,2\n"] + [
        _generate_file_text(rng, raw[:20]) for _ in range(20)
    ]
    limits = [None, math.nan, 0.0, 25.0, math.inf]
    rows_by_table = {
        tables.RAW: raw,
        tables.CORRECTIONS: corrections + rng.sample(corrections, 60),
        tables.DELIVERIES: [
            (
                file_id,
                rng.choice(["a/1.csv", "a/2.csv", "../b c%20.csv"]),
                _random_timestamp(rng),
                text,
            )
            for file_id, text in enumerate(texts * 2, -3)
        ],
        tables.ARCHIVES: [(-1, "a.zip", b""), (0, "a.zip", zip_bytes({}))]
        + [
            (
                n,
                "a.zip",
                zip_bytes(
                    {"x.csv": texts[n], "é/y.csv": _generate_file_text(rng, raw)}
                ),
            )
            for n in range(1, 9)
        ],
        tables.RULES: [(0, None, 20_000.0, 25.0, 20.0)]
        + [
            (
                n,
                None,
                rng.choice([None, math.nan, 2e4]),
                rng.choice(limits),
                rng.choice(limits),
            )
            for n in range(1, 70)
        ],
        tables.REVIEWS: [
            rng.choice(raw[:400])
            | {
                "review_id": review_id,
                "reviewed_at": _random_timestamp(rng),
                "incident": rng.choice([True, False, None]),
            }
            for review_id in range(600)
        ],
    }
    return write_tables(folder, rows_by_table)


def write_tables(folder: Path, rows_by_table: dict[str, list]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
