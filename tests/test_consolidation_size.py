"""Test the shuffle cost of source consolidation. All records are synthetic."""

import re

from paxwatch.plans.consolidation import consolidate_sources
from paxwatch.schemas import CORRECTION_SCHEMA, DELIVERY_SCHEMA
from tests.builders import history, table
from tests.comparing import assert_same_rows


def test_consolidation_avoids_joins_on_route_month(spark, tmp_path, plans):
    raw = table(spark, history([50_000, 30_000, 30_000, 90_000], start="201812"))
    schemas = (CORRECTION_SCHEMA, "archive_id bigint, content binary", DELIVERY_SCHEMA)
    routes = consolidate_sources(
        raw, *(table(spark, [], schema) for schema in schemas), tmp_path
    )
    expected = [
        (50_000.0, None),
        (30_000.0, "normal"),
        (30_000.0, "normal"),
        (90_000.0, "watch"),
    ]
    assert_same_rows(routes.select("raw_passengers", "alert_level"), expected)
    assert not re.search(r"Join \[date#\d+, segment_label#", plans())
