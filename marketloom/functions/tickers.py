"""Asset classification by ticker symbol, using case-sensitive substring matching."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from marketloom.functions.numeric import ColumnOrName, column

# Ticker substrings that identify ETFs, and banks or other financial companies.
FUND_MARKERS = ("ETF", "BEES")
FINANCIAL_MARKERS = ("BANK", "FIN", "HDFC", "ICICI", "AXIS")


def has_marker(ticker: ColumnOrName, markers: Sequence[str]) -> Column:
    """Check whether the ticker contains any of the markers."""
    return (
        column(ticker).rlike("|".join(map(re.escape, markers)))
        if markers
        else lit(False)
    )


def is_etf(
    ticker: ColumnOrName = "ticker", markers: Sequence[str] = FUND_MARKERS
) -> Column:
    """Check whether the ticker contains an ETF marker."""
    return has_marker(ticker, markers)


def is_financial(
    ticker: ColumnOrName = "ticker", markers: Sequence[str] = FINANCIAL_MARKERS
) -> Column:
    """Check whether the ticker contains a financial-sector marker. A bank ETF matches both this and ``is_etf``."""
    return has_marker(ticker, markers)


def asset_group(ticker: ColumnOrName = "ticker") -> Column:
    """Classify the ticker as 'etf', 'financial' or 'other', in that order of precedence."""
    return (
        when(is_etf(ticker), "etf")
        .when(is_financial(ticker), "financial")
        .otherwise("other")
    )
