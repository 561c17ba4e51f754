"""Tests for the config that the publishing session inherits from the caller's session."""

import pytest

from meterdeck.session import MAX_SCAN_BYTES, create_publishing_session


@pytest.mark.parametrize(
    "given, expected",
    [
        ("4096", 4096),
        ("64KB", 65_536),
        ("1m", 1_048_576),
        ("134217728b", MAX_SCAN_BYTES),
        ("1g", MAX_SCAN_BYTES),
    ],
)
def test_publishing_session_never_increases_max_partition_bytes(
    spark, configure, given, expected
):
    configure("spark.sql.files.maxPartitionBytes", given)
    assert create_publishing_session(spark).conf.get(
        "spark.sql.files.maxPartitionBytes"
    ) == str(expected)


@pytest.mark.parametrize(
    "name, value",
    [("spark.sql.session.timeZone", "Asia/Tokyo"), ("parquet.block.size", "8192")],
)
def test_publishing_session_inherits_runtime_config(spark, name, value):
    caller_session = spark.newSession()
    caller_session.conf.set(name, value)
    assert create_publishing_session(caller_session).conf.get(name) == value
