"""Fixture for running operators with the query plans they would use on large inputs."""

from contextlib import ExitStack, contextmanager

import pytest

from marketloom.cluster import session_setting


@pytest.fixture
def many_partitions(spark):
    """A context manager that disables shuffle partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }

    @contextmanager
    def override_settings():
        with ExitStack() as stack:
            for name, value in settings.items():
                stack.enter_context(session_setting(spark, name, value))
            yield

    return override_settings
