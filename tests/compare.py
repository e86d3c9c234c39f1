"""Helpers for comparing tables, ignoring row order and allowing a floating-point tolerance."""

import os
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def sample_data(name: str) -> str:
    """Return the path to a sample dataset, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@cache
def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_timestamp(left.type):
            right = right.cast(left.type)
        assert left.type == right.type, name
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-12,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert left.equals(right), name


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
