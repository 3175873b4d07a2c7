"""The Spark session shared by all tests."""

import pytest

from fundloom.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Many tiny jobs run faster without the JVM's optimizing compiler and per-session class loaders.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            # Fail the test on any implicit Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            # Use a zone with daylight saving to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def root(tmp_path):
    """Return the root path for an empty warehouse."""
    return str(tmp_path / "tables")
