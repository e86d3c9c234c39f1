"""Build a small market dataset from the smallest sample plus rows covering the edge cases the schemas allow.

All assets, headlines, labels and malformed files here are synthetic test data.
"""

from datetime import UTC, date, datetime
from math import inf, nan
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from marketloom.kernels.gru import Shape
from marketloom.sources.schemas import INPUT_SCHEMAS
from marketloom.sources.tables import input_path
from tests.builders import make_arrow_table, evening
from tests.compare import sample_data

DAYS = list(pd.bdate_range(end="2025-12-31", periods=420).date)
CALM = "CALM & CO.NS"
WILD = "WILDBANKETF.NS"
FUND = "STEADYBEES.NS"
TWIN = "TWINBEES.NS"
FLAT = "FLAT.NS"
SHORT = "SHORT.NS"
BARELY = "BARELYETF.NS"
GAPPY = "GAPPYAUTO.NS"
UNLISTED = "PHARMfin.NS"
TICKER_WITHOUT_BARS = "GONE.NS"
SCALING = {
    "close_price": (100.0, 15.0),
    "log_returns": (0.0, 0.02),
    "rsi": (50.0, 20.0),
    "sma_50": (100.0, 2.0),
    "usd_inr": (80.0, 40.0),
    "volatility_20d": (0.01, 0.01),
    "daily_sentiment_score": (0.1, 0.5),
    "news_volume": (2.0, 3.0),
}
EDGE_CASE_TITLES = [
    None,
    "",
    "  padded GOLD  ",
    'Sensex "soars", then\r\nslumps\nagain\r',
    'Nifty ends in a backslash \\" \\',
    "Turbine blossoms",
    "mar\N{KELVIN SIGN}et and \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}nfosys are no keywords",
    "GDP wea\N{KELVIN SIGN}, café_surges नया अंक",
    "Bank  Nifty is not Bank Nifty",
    "calmco CALMCO, Wild and calmcorp profit surges",
    "filler " * 3000 + "surges as Calmco reports a profit",
]


def write_edge_case_market(output_dir: Path) -> str:
    rng = np.random.default_rng(7)
    edge_case_rows = {
        "assets": _assets(),
        "asset_sectors": [
            (CALM, " AUTO", DAYS[50]),
            (CALM, None, DAYS[150]),
            (WILD, "unheard of", DAYS[0]),
        ]
        * 2,
        "price_bars": _make_price_bars(),
        "headlines": _make_headlines(rng),
        "headline_labels": _make_sentiment_labels(),
        "scorer_weights": [("filler", nan, inf, 0.125)],
        "macro_quotes": _make_macro_quotes(),
        "landed_files": _make_raw_files(),
        "forecast_log": _forecasts(rng),
        "stored_models": _models(rng),
        "stored_scalers": _make_scalers(),
        "training_logs": _make_training_logs(),
        "run_metrics": _make_run_metrics(),
    }
    for name, schema in INPUT_SCHEMAS.items():
        edge_cases = make_arrow_table(schema, edge_case_rows[name])
        table = pa.concat_tables(
            [
                pq.read_table(input_path(sample_data("sf0.001"), name)).cast(
                    edge_cases.schema
                ),
                edge_cases,
            ]
        )
        pq.write_table(
            table.take(rng.permutation(len(table))), input_path(str(output_dir), name)
        )
    return str(output_dir)


def _assets() -> list[tuple]:
    duplicate_rows = [(CALM, "stock", "Calmco"), (WILD, "stock", "wild")] * 2
    other_rows = [
        (WILD, "etf", "Calmco"),
        (FUND, "etf", None),
        (TWIN, "ETF", "two words"),
        (TICKER_WITHOUT_BARS, "stock", ""),
    ]
    return (
        duplicate_rows
        + other_rows
        + [(ticker, "stock", None) for ticker in (FLAT, SHORT, BARELY, GAPPY)]
    )


def _make_random_walk_bars(
    ticker: str, n_days: int, volatility: float, seed: int
) -> list[tuple]:
    closes = (
        100.25
        * np.exp(np.random.default_rng(seed).normal(0, volatility, n_days).cumsum())
    ).round(4)
    return [
        (
            ticker,
            day,
            close - 0.25,
            close + 1,
            close - 1,
            close,
            close * 0.97,
            1000 + i,
            evening(day),
        )
        for i, (day, close) in enumerate(zip(DAYS[-n_days:], closes))
    ]


def _make_price_bars() -> list[tuple]:
    walk_specs = [
        (CALM, 420, 0.01, 1),
        (WILD, 400, 0.04, 2),
        (FUND, 410, 0.005, 3),
        (TWIN, 410, 0.005, 3),
    ]
    walk_specs += [
        (FLAT, 260, 0, 4),
        (SHORT, 9, 0.01, 5),
        (BARELY, 320, 0.01, 6),
        (GAPPY, 330, 0.02, 7),
    ]
    rows = [
        row
        for spec in [*walk_specs, (UNLISTED, 205, 0.02, 8)]
        for row in _make_random_walk_bars(*spec)
    ]
    corrections = [
        (GAPPY, DAYS[100], 99.0, 101.0, 98.0, nan, 97.0, 5),
        (GAPPY, DAYS[101], 0.0, inf, -3.0, 100.0, None, 2**40),
        (GAPPY, DAYS[160], None, None, None, None, None, 7),
        (GAPPY, DAYS[-1], None, 90.0, 110.0, 100.0, -inf, 7),
        (GAPPY, DAYS[-2], 100.0, 90.0, 110.0, 100.0, 0.0, 7),
        *(
            (GAPPY, DAYS[200 + offset], 120.0, 101.0, 99.0, 100.0, 99.0, volume)
            for offset, volume in enumerate((0, None, -4))
        ),
        ("IDLE.NS", DAYS[5], 1.0, 1.0, 1.0, 1.0, 1.0, 0),
        (SHORT, date(2014, 12, 31), 1.0, 1.0, 1.0, 1.0, 1.0, 3),
    ]
    return (
        rows
        + rows[:1] * 2000
        + [(*row, datetime(2026, 1, 20, tzinfo=UTC)) for row in corrections]
    )


def _make_headlines(rng: np.random.Generator) -> list[tuple]:
    sentiment_phrases = [
        "surges",
        "slumps",
        "opens",
        "soars on strong orders",
        "tumbles",
        "steadies amid weak exports",
    ]
    news_days = [day for i, day in enumerate(DAYS) if i % 23]
    rows = [
        (
            int(f"{day:%Y%m%d}"),
            "business",
            f"Market {phrase}",
            evening(day, int(rng.choice([0, 0, 0, 1, 40]))),
        )
        for day in news_days
        for phrase in rng.choice(sentiment_phrases, rng.integers(1, 5))
    ]
    just_after_midnight = datetime(2025, 3, 13, 0, 30, tzinfo=UTC)
    rows += [
        (20250312, None, title, just_after_midnight)
        for title in EDGE_CASE_TITLES + ["Wild profit surges"] * 1500
    ]
    invalid_dates = (None, -1, 0, 20250230, 20251301, 2025031, 202503121, 99999999)
    rows += [
        (publish_date, "", "Calmco profit slumps", just_after_midnight)
        for publish_date in invalid_dates
    ]
    return [(10**10 + i, *row) for i, row in enumerate(rows)]


def _make_sentiment_labels() -> list[tuple]:
    labels = [
        (0, "a", " Positive "),
        (0, "a", "positive"),
        (0, "b", "NEGATIVE"),
        (1, "a", "unsure"),
        (1, "b", None),
    ]
    return [
        (10**10 + id_offset, *annotation)
        for id_offset, *annotation in [
            *labels,
            (2, "a", "neutral"),
            (-5, "a", "neutral"),
        ]
    ]


def _make_macro_quotes() -> list[tuple]:
    late_arrival_ts = datetime(2026, 6, 1, tzinfo=UTC)
    invalid_quotes = [
        ("usd_inr", DAYS[-offset], value, late_arrival_ts)
        for offset, value in enumerate((nan, None, -1.0, inf), 1)
    ]
    return invalid_quotes * 2 + [
        ("USD_INR", DAYS[-9], 1.0, late_arrival_ts),
        ("gold", date(2026, 5, 1), 5.0, late_arrival_ts),
    ]


def _make_raw_files() -> list[tuple]:
    daily_closes = [(day, 50 + (i * 7) % 11) for i, day in enumerate(DAYS[:60])]
    valid_lines = [
        f"{day} 00:00:00+05:30,{100 + close},{close},x,{close + 1},{close - 1}"
        for day, close in reversed(daily_closes)
    ]
    malformed_lines = [
        "junk",
        "",
        "2024-02-30,1,1",
        f"{DAYS[58]},7,5e1,,NaN,-",
        f"{DAYS[59]},1.5,null",
        f"{DAYS[60]},0,1d",
    ]
    return [
        (
            "stocks/A+B 5%&C.NS.csv",
            "\r\n".join(
                [
                    "Date,Volume,Close,Notes,High,Low",
                    "Ticker,A,A",
                    *valid_lines,
                    *malformed_lines,
                ]
            ),
        ),
        (
            "stocks/NOVOLUMEFIN.csv",
            "\n".join(
                [
                    ",Low,High,Close",
                    *(f"{day},1,99,{close}" for day, close in daily_closes),
                ]
            ),
        ),
        (
            "stocks/NOHIGH.csv",
            "\n".join(
                [
                    "Date,Close,Low,Volume",
                    *(f"{day},{close},1,5" for day, close in daily_closes),
                ]
            ),
        ),
        ("stocks/EMPTY.csv", ""),
        ("stocks/NULL.csv", None),
        ("stocks/ERROR.csv", "Too many requests"),
        ("stocks/HALF.csv.tmp", "Date,Close\n2024-01-02,5"),
        ("news/empty.csv", ""),
        ("news/null.csv", None),
        ("news/header only.csv", "Date,Title\n"),
        (
            "news/old.csv",
            'Title,Date\r\n"a, ""b""\r\nc\nd",20240102\r\n\r\n  pad \\,2024012\r\nshort\r\n,\r\n',
        ),
        (
            "news/new.csv",
            'headline_text,x,publish_date,headline_category\n#é,1,20240230," c "\n\n"",,,\nb\\,,\nb\\,,',
        ),
        (
            "news/quoted.csv",
            'publish_date,headline_text\r\n20240103,"last, quoted"\r\n20240104,"ends\r\n"\r\n',
        ),
    ]


def _forecasts(rng: np.random.Generator) -> list[tuple]:
    rows = [
        (ticker, day, member, rng.normal(0, 0.01), evening(day))
        for ticker in (CALM, WILD, GAPPY, TICKER_WITHOUT_BARS)
        for day in DAYS[95:210] + DAYS[-3:]
        for member in range(3)
    ]
    revisions = [
        (*row[:3], value, evening(row[1], 30))
        for row, value in zip(rows, (nan, None, inf, 0.0, 0.5))
    ]
    rows += [
        (FLAT, day, member, 0.0, evening(day))
        for day in DAYS[-9:]
        for member in (0, 1, 2, 7)
    ]
    return (
        rows + rows[:20] + revisions + [(SHORT, DAYS[-2], 0, 0.01, evening(DAYS[-2]))]
    )


def _models(rng: np.random.Generator) -> list[tuple]:
    def make_model_row(
        ticker,
        member,
        lookback=15,
        features=tuple(SCALING),
        units=(3, 2),
        output_bias=(0.001,),
    ):
        weights = rng.normal(0, 0.1, Shape(len(features), *units).n_weights - 1)
        return (
            ticker,
            member,
            lookback,
            features,
            *units,
            [*weights, *output_bias],
            DAYS[-30 - member],
        )

    invalid_models = [
        make_model_row(GAPPY, member, output_bias=bias)
        for member, bias in enumerate([(), (nan,), (None,)], 1)
    ]
    return [
        *(
            make_model_row(ticker, member)
            for ticker in (CALM, TICKER_WITHOUT_BARS, TWIN)
            for member in range(3)
        ),
        *(make_model_row(ticker, 0) for ticker in (FLAT, SHORT, GAPPY, BARELY)),
        make_model_row(WILD, 0, 10, ("rsi", "close_price"), (5, 1)),
        make_model_row(WILD, 2, 1, ("sma_50", "volatility_20d", "log_returns")),
        make_model_row(UNLISTED, 0, 6),
        make_model_row(UNLISTED, 1, 7),
        make_model_row(FUND, 0, 0),
        make_model_row(FUND, 1, features=()),
        *invalid_models,
    ]


def _make_scalers() -> list[tuple]:
    invalid_scalers = {
        (TWIN, "rsi"): (50.0, 0.0),
        (TWIN, "sma_50"): (nan, 1.0),
        (TWIN, "log_returns"): (0.0, None),
    }
    return [
        (
            ticker,
            feature,
            feature_index,
            *invalid_scalers.get((ticker, feature), scaling),
        )
        for ticker in (
            CALM,
            WILD,
            FUND,
            TWIN,
            FLAT,
            SHORT,
            GAPPY,
            UNLISTED,
            TICKER_WITHOUT_BARS,
            "IDLE.NS",
        )
        for feature_index, (feature, scaling) in enumerate(SCALING.items())
    ]


def _make_training_logs() -> list[tuple]:
    return [
        (CALM, 0, [3.0, nan, 1.0], [2.0, 1.0, 1.0, None, *[5.0] * 6]),
        (CALM, 2, None, [inf, -inf]),
        (WILD, 0, [], None),
        (WILD, 1, [1.0, None], []),
    ]


def _make_run_metrics() -> list[tuple]:
    rows = [
        (CALM, 0.5, 1.0, nan, -3.0),
        (WILD, 9.0, None, inf, nan),
        (FUND, 0.5, 2.0, 1.0, 0.9),
    ]
    rows += [(TWIN, nan, 2.0, 1.0, 0.9), (FLAT, 0.7, 0.0, 0.0, 1.0)]
    return [("zeta/Last_Metrics.csv", *row) for row in rows] + [
        ("zz/metrics/other.csv", CALM, None, None, nan, 0.1)
    ]
