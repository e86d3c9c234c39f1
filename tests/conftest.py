"""Shared test fixtures: a Spark session and a small market dataset."""

import pytest

from marketloom.cluster import build_session, materialize
from marketloom.operators.sequences import sequence_rows
from marketloom.plans.datasets_sql import TRAINING_ROWS
from tests.compare import run_sql
from tests.odd_market import write_edge_case_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "3",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[3]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market(spark, tmp_path_factory):
    """An input folder containing the smallest sample dataset plus edge-case rows."""
    return write_edge_case_market(tmp_path_factory.mktemp("market"))


@pytest.fixture(scope="session")
def scaled_rows(spark, market):
    """Materialized sequence rows built from the ``market`` dataset."""
    return materialize(
        sequence_rows(spark.createDataFrame(run_sql(TRAINING_ROWS, market)))
    )


@pytest.fixture
def out(tmp_path):
    """An output path that does not exist yet. It deliberately contains a space to test path handling."""
    return str(tmp_path / "job output")
