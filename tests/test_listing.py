"""Tests for distributed file listing and byte-range CSV reads. All file contents are synthetic."""

import csv
import io
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from marketloom.kernels.csv_bytes import Records
from tests.builders import values


def write_files(base_dir, file_contents):
    for name, text in file_contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(['"', '""', ",", "\n", "\r\n", "a", "é ", "\\"]), max_size=25
    ).map("".join)
)
def test_parsed_fields_match_csv_module(text):
    expected = [
        [field.encode() for field in record]
        for record in csv.reader(io.StringIO(text, newline=""))
        if record
    ]
    records = Records(text.encode())
    assert [records.fields(i) for i in range(len(records))] == expected
    assert records.column(1).to_pylist() == [
        record[1] if record[1:] else None for record in expected
    ]
