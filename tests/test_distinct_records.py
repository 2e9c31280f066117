"""Tests for counting duplicate records in bounded batches. All records are synthetic."""

from pyspark.sql import functions as F
from paxwatch.quality.records import deduplicate_records
from tests.builders import record, table
from tests.comparing import assert_same_rows

RECORDS = [
    record(lsn_obs=remark, source_file=f"{n}.csv")
    for n, remark in enumerate([None, "", None, "x", None, ""])
]
EXPECTED_COUNTS = [(None, 3), ("", 2), ("x", 1)]


def test_counts_duplicates_with_extra_array_column(spark):
    raw_df = table(spark, RECORDS).withColumn("tags", F.array("lsn_seg"))
    assert_same_rows(
        deduplicate_records(raw_df).select("lsn_obs", "_copies"), EXPECTED_COUNTS
    )
