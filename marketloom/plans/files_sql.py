"""DuckDB reference queries that compute the price file jobs' results from the archived landing directory."""

from marketloom.plans.prices_sql import ADJUSTED_BARS, build_indicators_query

_PRICES = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
}


def _parse_number(header_name: str) -> str:
    cast_expr = f"try_cast(fields[list_position(header, '{header_name}')] AS DOUBLE)"
    return f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END"


PRICE_LINES = rf"""
WITH files AS (
    SELECT file_path[8:-5] AS ticker, regexp_split_to_array(file_text, '\r?\n') AS lines
    FROM landed_files WHERE file_path LIKE 'stocks/%.csv'
),
lines AS (
    SELECT ticker, string_split(lines[1], ',') AS header, string_split(unnest(lines), ',') AS fields,
        generate_subscripts(lines, 1) AS line_no
    FROM files
)
SELECT ticker, try_cast(regexp_extract(fields[1], '^\d\d\d\d-\d\d-\d\d') AS DATE) AS trade_date,
    {", ".join(f"{_parse_number(header_name)} AS {name}" for name, header_name in _PRICES.items())},
    try_cast(regexp_extract(fields[list_position(header, 'Volume')], '^[+-]?\d+$') AS BIGINT) AS volume,
    header, line_no
FROM lines WHERE line_no > 1 AND trade_date IS NOT NULL
"""

FILE_BARS = f"SELECT * EXCLUDE (header, line_no) FROM ({PRICE_LINES})"

LAST_LINE_PER_DAY = f"""
SELECT * EXCLUDE (line_no), (count(*) OVER same_day)::INT AS n_lines FROM ({PRICE_LINES})
WINDOW same_day AS (PARTITION BY ticker, trade_date)
QUALIFY line_no = max(line_no) OVER same_day
"""

_TRADED_FILE_BARS = f"""
SELECT ticker, trade_date, {", ".join(f"if({name} > 0, {name}, NULL) AS {name}" for name in _PRICES)}, volume
FROM ({LAST_LINE_PER_DAY})
WHERE list_has_all(header, ['High', 'Low', 'Close']) AND (volume > 0 OR NOT list_contains(header, 'Volume'))
"""

FILE_FEATURES = f"SELECT * FROM ({build_indicators_query(_TRADED_FILE_BARS)}) WHERE sma_50 IS NOT NULL"

EXPORTED_BARS = f"SELECT * EXCLUDE (fetched_at) FROM ({ADJUSTED_BARS})"
