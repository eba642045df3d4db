"""Shared fixtures for the Spark session and sample table paths."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shelfloom import skew
from shelfloom.session import session_builder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        session_builder("shelfloom-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to catch date logic that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_tables_path(scale_factor: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(root, scale_factor)


@pytest.fixture(scope="session")
def tables() -> str:
    """Path to the sample dataset: a few thousand reviews of a few hundred products."""
    return _get_sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    """Path to a 10x larger dataset, for model accuracy tests that need more data."""
    return _get_sample_tables_path("sf0.1")


@pytest.fixture
def early_salting(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the hot key thresholds so that small inputs trigger salting."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 8)
    monkeypatch.setattr(skew, "BYTES_PER_KEY", 0)
