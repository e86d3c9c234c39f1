"""Tests for semi-joins against a lookup table too large to broadcast. All join keys are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from marketloom.cluster import session_setting
from marketloom.operators import lookups
from tests.builders import make_df


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        session_setting(spark, "spark.sql.shuffle.partitions", "12"),
    ):
        yield


@pytest.mark.parametrize("bitmap_words", [1, lookups.MAX_BITMAP_WORDS])
def test_semi_join_distributes_skewed_key_and_is_exact_at_any_bitmap_saturation(
    monkeypatch, bitmap_words
):
    monkeypatch.setattr(lookups, "MAX_BITMAP_WORDS", bitmap_words)
    rows = list(
        enumerate(
            ["hot"] * 3000 + ["the"] * 3000 + [f"w{i}" for i in range(900)] + [None, ""]
        )
    )
    lookup_keys = ["hot", "hot", "unused", None, *(f"w{i}" for i in range(0, 900, 3))]
    matched_df = lookups.semi_join_by_key(
        make_df("id bigint, name string", rows),
        make_df("name string", zip(lookup_keys)),
        "name",
        "id",
    )
    actual = matched_df.select(
        "id", "name", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (row_id, key) for row_id, key in rows if key and key in lookup_keys
    ]
    assert max(Counter(row.task for row in actual if row.name == "hot").values()) < 1200


def test_empty_lookup_returns_no_rows():
    df = make_df("id bigint, name string", [(1, "a")])
    assert lookups.semi_join_by_key(
        df, make_df("name string", []), "name", "id"
    ).isEmpty()
