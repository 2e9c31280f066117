"""Column names, label values and declared schemas of the input and output tables."""

# Headers that every delivery must have, spelled and ordered as the reporting offices publish them.
REQUIRED_HEADERS = (
    "ANMOIS",
    "LSN_SEG",
    "LSN_1",
    "LSN_2",
    "LSN_2_CONT",
    "LSN_PAX",
    "LSN_PEQ",
    "LSN_DRT",
    "LSN_FRP",
)
OPTIONAL_HEADERS = ("LSN_CIE", "LSN_OBS")

REQUIRED_COLUMNS = tuple(header.lower() for header in REQUIRED_HEADERS)
RAW_HEADERS = {header.lower(): header for header in REQUIRED_HEADERS + OPTIONAL_HEADERS}
RAW_DIMENSIONS = ("lsn_seg", "lsn_1", "lsn_2", "lsn_2_cont")
RAW_MEASURES = ("lsn_pax", "lsn_peq", "lsn_drt", "lsn_frp")

ROUTE = ("segment_label", "origin_zone", "destination")
# The route key with its highest-cardinality column first: Spark's sort compares that column's prefix before full rows.
ROUTE_SORT_KEY = ("destination", "origin_zone", "segment_label")
ROUTE_MONTH = ("date", *ROUTE)
MEASURES = ("passengers", "commercial_units", "direct_flights")

RAW_SCHEMA = ", ".join(f"{name} string" for name in (*RAW_HEADERS, "source_file"))

DELIVERY_SCHEMA = (
    "file_id bigint, file_path string, delivered_at timestamp_ntz, content string"
)

CORRECTION_SCHEMA = (
    "correction_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz, change_kind string, "
    + ", ".join(f"{name} string" for name in REQUIRED_COLUMNS)
)

MASTER_SCHEMA = (
    "anmois string, lsn_seg string, lsn_1 string, lsn_2 string, lsn_2_cont string, "
    "lsn_pax double, lsn_peq double, lsn_drt double, lsn_frp double, lsn_cie string, lsn_obs string, "
    "source_file string, date date, year int, month int, route_label string, segment_label string, "
    "origin_zone string, destination string, destination_continent string, "
    "passengers double, commercial_units double, direct_flights double"
)

MONTHLY_SCHEMA = (
    "date date, year int, month int, segment_label string, passengers double, commercial_units double, "
    "direct_flights double, destinations bigint, passengers_yoy_pct double, direct_flights_yoy_pct double"
)

MONITOR_SCHEMA = (
    "date date, year int, month int, segment_label string, origin_zone string, destination string, "
    "destination_continent string, passengers double, direct_flights double, passengers_last_year double, "
    "direct_flights_last_year double, passengers_yoy_pct double, direct_flights_yoy_pct double, "
    "rolling_3m_passengers double, rolling_gap_pct double, alert_level string, alert_reason string"
)

SUMMARY_SCHEMA = (
    f"{MONTHLY_SCHEMA}, source_label string, source_updated_at string, source_url string, "
    "latest_data_month string, covered_years string"
)


def column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema string into an ordered mapping of column name to data type."""
    return dict(field.split() for field in schema.split(","))


MASTER_COLUMNS = tuple(column_types(MASTER_SCHEMA))
MONTHLY_COLUMNS = tuple(column_types(MONTHLY_SCHEMA))
MONITOR_COLUMNS = tuple(column_types(MONITOR_SCHEMA))
