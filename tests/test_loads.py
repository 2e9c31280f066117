"""Tests for mixed-format ingestion, file validation and source consolidation. Malformed inputs are synthetic."""

import random

import pytest

from paxwatch.errors import InputError, RejectedFileError
from paxwatch.plans.consolidation import consolidate_sources
from paxwatch.plans.landing import load_landing_folder
from paxwatch.plans.quarantine import quarantine_path
from paxwatch.plans.screening import load_well_formed
from paxwatch.quality.malformed import validate_csv
from paxwatch.quality.reissues import redelivery_diff
from paxwatch.schemas import CORRECTION_SCHEMA, DELIVERY_SCHEMA
from paxwatch.sources.tables import read_raw
from tests.builders import (
    HEADER,
    column,
    correction,
    csv_text,
    delivery,
    history,
    month,
    record,
    table,
    zip_bytes,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.unzipping import detect_csv_faults

TEXT = csv_text([*history([100, 20]), record("2019"), record(lsn_2="_TOTAL")])


def test_landing_load_detects_format_from_content_and_reports_every_file(
    spark, tmp_path
):
    files = {
        "archive.CSV": (
            zip_bytes({"a.csv": TEXT, "b.csv": TEXT}),
            "archive",
            "ok",
            8,
            4,
            240.0,
        ),
        "_held/.text.zip": (TEXT.encode(), "text", "ok", 4, 2, 120.0),
        "header only": (HEADER.encode(), "text", "ok", 0, 0, 0.0),
        "_empty": (b"", "empty", "missing_columns", 0, 0, 0.0),
        "cut off": (b"PK\x03", "archive", "unreadable", 0, 0, 0.0),
        "no table": (zip_bytes({"a.txt": TEXT}), "archive", "no_csv", 0, 0, 0.0),
        "old encoding": (TEXT.encode("latin-1"), "text", "unreadable", 0, 0, 0.0),
        "error page.zip": (b"<html>\nNot found", "text", "missing_columns", 0, 0, 0.0),
    }
    landing_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    (landing_dir / "_held").mkdir(parents=True)
    for name, (content, *_) in files.items():
        (landing_dir / name).write_bytes(content)
    with pytest.raises(RejectedFileError, match="_empty: missing_columns"):
        load_landing_folder(spark, landing_dir, out_dir, strict=True)
    assert not out_dir.exists()

    assert_same_rows(
        load_landing_folder(spark, landing_dir, out_dir),
        [(name, *row[1:]) for name, row in files.items()],
    )
    lineage_df = read_raw(spark, out_dir).select("file_name", "member").distinct()
    assert_same_rows(
        lineage_df,
        [("archive.CSV", "a.csv"), ("archive.CSV", "b.csv"), ("_held/.text.zip", None)],
    )
    with pytest.raises(InputError, match="exists already"):
        load_landing_folder(spark, landing_dir, out_dir)
    single_file_report_df = load_landing_folder(
        spark, landing_dir / "_held/.text.zip", tmp_path / "alone"
    )
    assert_same_rows(single_file_report_df, [(".text.zip", "text", "ok", 4, 2, 120.0)])


def test_csv_validation_matches_reference_parser_on_random_input(spark):
    rng = random.Random(1)
    fragments = ["a", "é", ";", ";", '"', "\n", "\n", "\r\n", "\r"]
    texts = [
        "\N{BYTE ORDER MARK}" * (n % 2)
        + "".join(rng.choices(fragments, k=rng.randrange(20)))
        for n in range(3000)
    ]
    validated_df = validate_csv(
        table(spark, [(text,) for text in [*texts, None]], "content string")
    )
    assert collect_rows(validated_df) == [
        (text, *detect_csv_faults(text or "")) for text in [*texts, None]
    ]


def test_only_well_formed_files_are_loaded(spark, tmp_path):
    texts = [
        'LSN_1;LSN_2\n"a\nb";c\nd',
        'LSN_1\n\n"a\nb"\nc;d\ne;f',
        'LSN_1\na\n"b\nc',
        "\n",
    ]
    deliveries_df = table(
        spark,
        [delivery(n, f"{n}.csv", 1, text) for n, text in enumerate(texts)],
        DELIVERY_SCHEMA,
    )
    with pytest.raises(RejectedFileError, match=r"1.csv: extra_cells \(line 5\)"):
        load_well_formed(deliveries_df, tmp_path, strict=True)
    assert not list(tmp_path.iterdir())

    assert load_well_formed(deliveries_df, tmp_path).count() == 4
    assert_same_rows(
        read_raw(spark, tmp_path).select("file_id", "lsn_1"), [(0, "a\nb"), (0, "d")]
    )
    quarantined_df = spark.read.parquet(
        quarantine_path(tmp_path, "malformed_files")
    ).select("file_path", "status", "fault_line")
    assert_same_rows(
        quarantined_df,
        [
            ("1.csv", "extra_cells", 5),
            ("2.csv", "unclosed_quote", 3),
            ("3.csv", "empty", None),
        ],
    )


def test_redelivery_diff_reports_unclosed_quote_causing_removed_months(spark, tmp_path):
    deliveries = [
        delivery(1, "a", 1, TEXT),
        delivery(2, "a", 2, TEXT.replace("0,5", '"0,5', 1)),
    ]
    assert column(
        redelivery_diff(table(spark, deliveries, DELIVERY_SCHEMA), report_dir=tmp_path),
        "date",
    ) == [month(1)]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "file_problems")),
        [("a", "unclosed_quote", "2")],
    )


def test_consolidation_sums_sources_and_alerts_on_combined_total(spark, tmp_path):
    raw_df = table(spark, [*history([7, 5000, 5000, 1], "201812"), record("raw")])
    corrections = [
        correction(1, 1, "SET", "201903", 9000),
        correction(2, 1, "DELETE", "201902"),
    ]
    corrections.append(correction(3, 1, None, ""))
    archives = [
        (
            1,
            zip_bytes(
                {"a.csv": csv_text([*history([None, 4000, 8000]), record("zip")])}
            ),
        ),
        (2, b"PK"),
    ]
    deliveries = [
        delivery(1, "a", 1, csv_text(history([999]))),
        delivery(2, "a", 2, csv_text([*history([None, None, 7000]), record("file")])),
        delivery(3, "a", 3, "ANMOIS\n201901"),
    ]
    other_source_dfs = [
        table(spark, corrections, CORRECTION_SCHEMA),
        table(spark, archives, "archive_id bigint, content binary"),
        table(spark, deliveries, DELIVERY_SCHEMA),
    ]
    consolidate_sources(raw_df, *other_source_dfs, tmp_path)
    routes_df = consolidate_sources(raw_df, *other_source_dfs, tmp_path).drop(
        "segment_label", "origin_zone", "destination"
    )
    assert_same_rows(
        routes_df,
        [
            (month(-1), 7.0, None, None, 7.0, 1.0, 10.0, None, None),
            (month(0), 5000.0, None, None, 5000.0, 1.0, 10.0, "normal", "RAS"),
            (month(1), None, 4000.0, None, 4000.0, 1.0, 10.0, "normal", "RAS"),
            (
                month(2),
                9000.0,
                8000.0,
                7000.0,
                24_000.0,
                3.0,
                30.0,
                "watch",
                "Au-dessus du rythme recent",
            ),
        ],
    )
    assert column(
        spark.read.parquet(str(tmp_path / "latest_alerts")), "passengers"
    ) == [24_000]

    def read_quarantine(*path_parts):
        return spark.read.parquet(quarantine_path(tmp_path, *path_parts))

    bad_periods_df = read_quarantine("bad_periods").select(
        "anmois", "source", "archive_id", "file_id"
    )
    assert_same_rows(
        bad_periods_df,
        [
            ("raw", "raw", None, None),
            ("zip", "archive", 1, None),
            ("file", "delivery", None, 2),
        ],
    )
    assert column(read_quarantine("archives", "file_problems"), "file") == ["2"]
    assert column(read_quarantine("rejected_deliveries"), "file_id") == [3]
    assert column(read_quarantine("unusable_corrections"), "correction_id") == [3]
