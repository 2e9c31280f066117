"""Licence lookup. The copyright holders are made up."""

import textwrap

from paxwatch.llm import queries
from paxwatch.llm.license_texts import build_standard_license_texts
from paxwatch.llm.licenses import scan_licenses, standard_licenses
from paxwatch.sources.tables import read_table
from tests.builders import table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, edge_case_rows, with_clashing_columns

TEXTS = dict(reversed(build_standard_license_texts()))


def test_license_matching_ignores_formatting_but_not_wording_changes(spark):
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
    bsd_variant = (
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("copyright holder", "copyright\nowner")
    )
    cases = [
        (
            f"MIT Licence\r\n\r\nCopyright (c) 2031 Orvane Ltd\r\n{mit.upper()}",
            "MIT",
            ["MIT"],
        ),
        (
            textwrap.indent(
                textwrap.fill(mit.replace("sublicense", "sub-licence"), 31), " * "
            ),
            "MIT",
            ["MIT"],
        ),
        (
            f"© Orvane\nAll rights reserved.\n{bsd_variant.replace(' and ', ' & ')}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0", ["Apache-2.0"]),
        (mit.replace("without restriction", "with restriction"), None, []),
        (mit + "It shall be used for good.", None, []),
        (
            f"Some code\n{TEXTS['MPL-2.0']}\nmore\nLicensed under CC BY-NC 4.0.",
            None,
            ["CC-BY-NC-4.0", "MPL-2.0"],
        ),
        ("This is not released under the MIT License.", None, []),
        ("Copyright 2031 Orvane", None, []),
    ]
    result_df = scan_licenses(
        documents(spark, enumerate(case[0] for case in cases)), standard_licenses(spark)
    )
    assert collect_rows(result_df.orderBy("doc_id").select("license", "licenses")) == [
        case[1:] for case in cases
    ]


def test_handles_edge_case_documents_and_licenses(spark):
    license_rows = [
        ("B", "One."),
        ("A", "ONE"),
        ("A", "ONE"),
        (None, "one"),
        ("Empty", "..."),
        ("Null", None),
    ]
    licenses = table(spark, license_rows, "license string, text string")
    result_df = scan_licenses(
        with_clashing_columns(documents(spark, edge_case_rows())), licenses
    )
    expected = [
        (row[0], "A" if row[1] == "one" else None) for row in set(edge_case_rows())
    ]
    assert_same_rows(result_df.select("doc_id", "license"), expected)
    assert scan_licenses(documents(spark, []), licenses).isEmpty()
    assert (
        scan_licenses(documents(spark, [(1, "one")]), licenses.limit(0))
        .first()
        .licenses
        == []
    )


def test_license_query_finds_every_license_notice(spark, medium_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    docs = collect_rows(
        read_table(spark, medium_dir, queries.DOCUMENTS).select("doc_id", "text")
    )
    expected = [
        (
            n,
            ",".join(
                name for line, name in notices.items() if line in text.split("\n")
            ),
        )
        for n, text in docs
    ]
    assert any(names for _, names in expected)
    assert_same_rows(
        queries.license_matches(spark, medium_dir).select("doc_id", "licenses"),
        expected,
    )
