"""Builders for small test inputs. All routes and figures are synthetic."""

import datetime as dt
import io
import zipfile
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paxwatch import schemas

HEADER = ";".join(schemas.REQUIRED_HEADERS)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    types = schemas.column_types(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in types.items()]),
    )


def table(
    spark: SparkSession,
    rows: Iterable[Mapping | tuple],
    schema: str = schemas.RAW_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def month(offset: int, start: str = "201901") -> dt.date:
    year, month_index = divmod(int(start[:4]) * 12 + int(start[4:]) - 1 + offset, 12)
    return dt.date(year, month_index + 1, 1)


def record(
    anmois: str | None = "202401", pax: object = 100, **cells: str | None
) -> dict:
    defaults = {
        "anmois": anmois,
        "lsn_seg": "INTL",
        "lsn_1": "MÉTROPOLE",
        "lsn_2": "ORVANE",
        "lsn_2_cont": "BORÉE",
        "lsn_pax": None if pax is None else str(pax),
        "lsn_peq": "1",
        "lsn_drt": "10",
        "lsn_frp": "0,5",
        "source_file": "north/traffic.csv",
    }
    return defaults | cells


def history(
    passengers: Iterable[float | None], start: str = "201901", **cells: str | None
) -> list[dict]:
    """Build one record per month, beginning at ``start``; ``None`` skips a month."""
    period_values = (
        (f"{month(offset, start):%Y%m}", value)
        for offset, value in enumerate(passengers)
    )
    return [
        record(period, value, **cells)
        for period, value in period_values
        if value is not None
    ]


def routes_table(
    spark: SparkSession,
    series: Mapping[str, Iterable[float | None]],
    start: str = "201901",
) -> DataFrame:
    """Build a monthly time series with one route per destination; ``None`` skips a month."""
    rows = [
        (
            month(offset, start),
            "International",
            "Metropole",
            destination,
            1,
            float(value),
            10.0,
        )
        for destination, values in series.items()
        for offset, value in enumerate(values)
        if value is not None
    ]
    key_schema = (
        "date date, segment_label string, origin_zone string, destination string"
    )
    return table(
        spark,
        rows,
        f"{key_schema}, records bigint, passengers double, direct_flights double",
    )


def csv_text(
    records: Iterable[Mapping],
    headers: Iterable[str] = schemas.REQUIRED_HEADERS,
    line_ending: str = "\n",
) -> str:
    def escape_field(value: str | None) -> str:
        text = value or ""
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set(';"\r\n') else text
        )

    lines = [
        list(headers),
        *(
            [escape_field(row.get(header.lower())) for header in headers]
            for row in records
        ),
    ]
    return "".join(";".join(line) + line_ending for line in lines)


def zip_bytes(
    members: Mapping[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def delivery(file_id: int, path: str, day: int, content: str) -> dict:
    return {
        "file_id": file_id,
        "file_path": path,
        "delivered_at": dt.datetime(2025, 1, day),
        "content": content,
    }


def correction(
    correction_id: int,
    day: int,
    kind: str | None,
    anmois: str,
    pax: object = None,
    **cells: str | None,
) -> dict:
    issued_at = dt.datetime(2025, 1, day)
    metadata = {
        "correction_id": correction_id,
        "issued_at": issued_at,
        "received_at": issued_at,
        "change_kind": kind,
    }
    return record(anmois, pax, **cells) | metadata
