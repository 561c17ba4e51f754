import pytest


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Reduce shuffle partitions, since the test tables are tiny and each partition costs a Python task."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Disable broadcast joins and partition coalescing to force the plans used for large inputs."""
    monkeypatch.setattr("meterdeck.llm.tasks.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("meterdeck.operators.skew.HASH_BUCKETS", 8)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
