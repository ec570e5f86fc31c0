import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Reduce shuffle partitions: the corpora are tiny and each partition calls a Python worker."""
    settings({"spark.sql.shuffle.partitions": "3"})
