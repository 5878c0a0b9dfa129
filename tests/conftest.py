"""Shared fixtures for the Spark session, test tables and configuration overrides."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from linkrank.session import build_session
from tests.odd_tables import make_edge_case_rows, write_tables
from tests.support import LARGE_SCALE_SETTINGS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the hand-written edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture
def cluster_sized(spark: SparkSession) -> Iterator[None]:
    """Force large-scale code paths: lower the hot-key threshold and disable broadcast joins."""
    with LARGE_SCALE_SETTINGS.applied_to(spark):
        yield


@pytest.fixture(params=["small", "cluster_sized"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default settings and once with `cluster_sized`."""
    if request.param == "cluster_sized":
        request.getfixturevalue("cluster_sized")
