"""Check that queries expressible in SQL match the columns, types and rows of their DuckDB reference."""

import pytest

from paxwatch.analytics import sql as analytics
from paxwatch.analytics.verdicts import load_verdicts
from paxwatch.catalog import all_queries
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_verdicts_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(load_verdicts(spark, data_dir), analytics.VERDICTS, data_dir)


def test_catalog_excludes_intermediate_tables():
    assert not all_queries().keys() & {
        "master",
        "yearly_master",
        "monitored_months",
        "alerts",
        "verdicts",
    }
