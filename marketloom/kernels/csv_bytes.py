"""Record and field parsing for chunks of CSV bytes.

A quote opens a quoted field only at the start of the field; anywhere else it is a literal character.
Text after a closing quote is part of the field. Records are terminated by LF or CRLF.
"""

import re

import numpy as np
import pyarrow as pa

# The capture group matches the closing quote, and is empty if the input ends before it.
_QUOTED = re.compile(rb'"(?<![^,\n]")(?:[^"]++|"")*+("?)')
_LF, _CR, _COMMA, _QUOTE = b'\n\r,"'


def record_starts(lines: bytes, begins_inside: bool) -> tuple[np.ndarray, bool]:
    """Return the record start offsets in a chunk of complete lines, and whether it ends inside a quoted field."""
    data = b'"' + lines if begins_inside else b"\n" + lines
    quote_bounds, ends_inside = _quoted_ranges(data)
    newlines = np.flatnonzero(np.frombuffer(data, np.uint8)[:-1] == _LF)
    return newlines[~_is_quoted(newlines, quote_bounds)], ends_inside


class Records:
    """CSV records parsed from bytes that start at a record boundary.

    Blank lines are skipped. An unterminated quoted field extends to the end of the input.
    """

    def __init__(self, data: bytes):
        quote_bounds, ends_inside = _quoted_ranges(data)
        if ends_inside:
            quote_bounds[-1] += 1
        raw = np.frombuffer(data + (b'"\n' if ends_inside else b"\n"), np.uint8)
        ends = np.flatnonzero((raw == _COMMA) | (raw == _LF))
        ends = ends[~_is_quoted(ends, quote_bounds)]
        starts = np.append(0, ends[:-1] + 1)
        is_record_end = raw[ends] == _LF
        ends -= is_record_end & (raw[ends - 1] == _CR)

        last_fields = np.flatnonzero(is_record_end)
        first_fields = np.append(0, last_fields[:-1] + 1)
        is_non_blank = starts[first_fields] < ends[last_fields]
        self._first = first_fields[is_non_blank]
        self._last = last_fields[is_non_blank]

        quotes = _structural_quote_positions(raw, quote_bounds)
        bounds = np.column_stack([starts, ends]).ravel()
        buffers = [
            None,
            pa.py_buffer(bounds - np.searchsorted(quotes, bounds)),
            pa.py_buffer(np.delete(raw, quotes)),
        ]
        # Fields are at even indices and delimiters at odd indices.
        self._pieces = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )

    def __len__(self) -> int:
        return len(self._first)

    def fields(self, record_index: int) -> list[bytes]:
        """Return the field values of one record."""
        return self._pieces[
            2 * self._first[record_index] : 2 * self._last[record_index] + 1
        ].to_pylist()[::2]

    def column(self, column_index: int | None) -> pa.Array:
        """Return the column at ``column_index``; null for records with too few fields, all null if it is None."""
        if column_index is None:
            return pa.nulls(len(self), pa.binary())
        field_indices = self._first + column_index
        return self._pieces.take(
            pa.array(2 * field_indices, mask=field_indices > self._last)
        ).cast(pa.binary())


def _quoted_ranges(data: bytes) -> tuple[np.ndarray, bool]:
    """Return alternating start and end offsets of the quoted ranges, and whether the last is unterminated."""
    quote_bounds, match = [], None
    for match in _QUOTED.finditer(data):
        quote_bounds += match.span()
    return np.array(quote_bounds, np.int64), match is not None and not match[1]


def _is_quoted(offsets: np.ndarray, quote_bounds: np.ndarray) -> np.ndarray:
    return np.searchsorted(quote_bounds, offsets, "right") % 2 == 1


def _structural_quote_positions(
    raw: np.ndarray, quote_bounds: np.ndarray
) -> np.ndarray:
    """Return the offsets of quotes to strip: opening and closing quotes, and the first of each escaped pair."""
    quotes = np.flatnonzero(raw == _QUOTE)
    quotes = quotes[_is_quoted(quotes, quote_bounds)]
    return np.union1d(quote_bounds[::2], quotes[1::2])
