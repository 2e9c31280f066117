"""Simple, unoptimized reference archive parsers used to validate the Spark readers."""

import csv
import io
import re
import zipfile
from paxwatch.schemas import RAW_HEADERS, REQUIRED_HEADERS


def _parse_zip_members(content: bytes) -> list[tuple[str, list[list[str]]]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if archive.testzip() is not None:
                return None
            csv_names = [name for name in archive.namelist() if name[-4:] == ".csv"]
            buffers = [
                io.StringIO(archive.read(name).decode("utf-8-sig"), newline="")
                for name in csv_names
            ]
    except (zipfile.BadZipFile, UnicodeDecodeError):
        return None
    return [
        (name, list(filter(None, csv.reader(buffer, delimiter=";"))))
        for name, buffer in zip(csv_names, buffers)
    ]


def detect_csv_faults(text: str) -> tuple:
    """Scan CSV text character by character; return the status, error line, and complete, short and long record counts."""
    rows = []
    line_number = 1
    state = "between records"
    for character in re.findall(
        r"(?s)\r\n|.", text.removeprefix("\N{BYTE ORDER MARK}")
    ):
        if state == "between records" and not character.endswith("\n"):
            rows.append({"line": line_number, "cells": 1})
            state = "may quote"
        if state == "quoted":
            state = "may quote" if character == '"' else state
        elif character.endswith("\n"):
            state = "between records"
        elif character == ";":
            rows[-1]["cells"] += 1
            state = "may quote"
        else:
            state = "quoted" if character == '"' and state == "may quote" else "plain"
        line_number += character.endswith("\n")

    complete_rows = rows[1:-1] if state == "quoted" else rows[1:]
    extra_cell_lines = [
        row["line"] for row in complete_rows if row["cells"] > rows[0]["cells"]
    ]
    counts = (
        len(complete_rows),
        sum(row["cells"] < rows[0]["cells"] for row in complete_rows),
        len(extra_cell_lines),
    )
    if state == "quoted":
        return "unclosed_quote", rows[-1]["line"], *counts
    return (
        ("extra_cells", extra_cell_lines[0], *counts)
        if extra_cell_lines
        else ("ok" if rows else "empty", None, *counts)
    )
