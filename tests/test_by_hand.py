"""Test response parsing, company tables and analytics against hand-computed values. All inputs are synthetic."""

import datetime as dt
import math

import pytest

from lotbook.conventions import BENCHMARK
from lotbook.queries.index import QUERIES
from tests.samples import NAN, parse_date, loaded, lot, rows, write_dataset


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name: str, *columns: str, **tables) -> list[tuple]:
        result = rows(
            QUERIES[query_name](spark, write_dataset(tmp_path, tables)), *columns
        )
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in result
        ]

    return run_query


def make_daily_bars(ticker: str, *closes: float) -> list[dict]:
    """Build one bar per day, starting on 2 January 2024."""
    return [
        loaded(ticker, str(parse_date("01-02") + dt.timedelta(n)), close=close)
        for n, close in enumerate(closes)
    ]


def test_wide_quotes_become_one_bar_per_complete_quote(answer):
    quote = {"ticker": "A", "open": 1, "high": 4, "low": 0.5, "close": 2, "volume": 7}
    quotes = [
        quote,
        quote | {"ticker": "IDLE", "close": NAN},
        quote | {"ticker": "B", "low": None},
    ]
    response = {
        "reply_id": 9,
        "date": dt.datetime(2024, 1, 2, 23, 30),
        "quotes": quotes,
    }
    assert answer("wide_quotes_to_bars", wide_quotes=[response]) == [
        (9, "A", parse_date("01-02"), 1, 4, 0.5, 2, 7)
    ]


def test_malformed_record_does_not_affect_other_records_in_response(answer):
    record = '{"date": "2024-01-02", "close": 9, "adjusted_close": 3, "volume": 100.0, "x": 1, "x": 2}'
    suffixes = ["", ', {"open": "n/a", "volume": 1.5}', ', 3, null, "{}", [{}]']
    responses = [
        {"reply_id": n, "ticker": "A.AS", "body": f"[{record}{suffix}]"}
        for n, suffix in enumerate(suffixes)
    ]
    assert answer(
        "eod_payloads_to_bars",
        "reply_id",
        "open",
        "close",
        "volume",
        eod_payloads=responses,
    ) == [
        (0, None, 3, 100),
        (1, None, 3, 100),
        (1, None, None, None),
        (2, None, 3, 100),
    ]
    assert answer("unreadable_eod_replies", eod_payloads=responses) == []


def test_listings_are_parsed_by_field_name_despite_malformed_rows(answer):
    prefix = '{"fields": ["ticker", "tier", "cik", "name"], "data": [["A", 1, 17.0, "Caf\\u00e9"], ["B", 1, 1.5]'
    bodies = [f"{prefix}]}}", f'{prefix}, "[1]", {{}}]}}', prefix]
    actual = answer(
        "listing_universe",
        listing_payloads=[{"payload_id": n, "body": b} for n, b in enumerate(bodies)],
    )
    common_rows = [(1, 17, "Café", "A", None), (2, None, None, "B", None)]
    assert actual == [(n, *row) for n in (0, 1) for row in common_rows] + [
        (1, index, *[None] * 4) for index in (3, 4)
    ]


def test_ticker_dimension_joins_watched_listings_to_profiles(answer):
    body = '{"fields": ["cik", "ticker"], "data": [[1, "AAA"], [2, "BBB"], [3, "UNWATCHED"]]}'
    actual = answer(
        "build_ticker_dimension",
        *("ticker", "sector", "market_cap", "market_cap_class"),
        listing_payloads=[{"payload_id": 1, "body": body}],
        company_info=[{"ticker": "AAA", "info_market_cap": 3e9, "sector": "Food"}],
        raw_positions=[lot(1), lot(2, sym="BBB")],
    )
    assert actual == [("AAA", "Food", 3e9, "mid"), ("BBB", None, None, None)]


def test_open_and_closed_lots_are_weighted_separately(answer):
    lots = [lot(1, buy_price=10), lot(2, buy_price=30), lot(3, sale_price=5)]
    tables = {"raw_positions": lots, "raw_prices": make_daily_bars("AAA", 20)}
    weights = answer(
        "lot_weights", "id", "cost_basis_pct", "market_value_pct", **tables
    )
    assert weights == [(1, 25, 50), (2, 75, 50), (3, 100, 100)]


def test_open_cost_basis_is_allocated_by_cap_class_industry_and_sector(answer):
    lots = [lot(1, shares=3), lot(2, sym="UNKNOWN"), lot(3, sold="02-01")]
    profile = {"ticker": "AAA", "fast_market_cap": 1e6, "sector": "Food"}
    assert answer(
        "allocation_by_sector", raw_positions=lots, company_info=[profile]
    ) == [
        ("cap_class", "Unclassified", 1, 10, 25),
        ("cap_class", "micro", 1, 30, 75),
        ("industry", "Unclassified", 2, 40, 100),
        ("sector", "Food", 1, 30, 75),
        ("sector", "Unclassified", 1, 10, 25),
    ]


def test_time_weighted_returns_are_unaffected_by_large_purchase(answer):
    lots = [lot(1), lot(2, shares=100, bought="01-03", sold="01-04")]
    assert answer(
        "time_weighted_returns",
        raw_positions=lots,
        raw_prices=make_daily_bars("AAA", 10, 20, 5, 10),
    ) == [
        ("h1", parse_date("01-03"), 1, 2, 2, 1),
        ("h1", parse_date("01-04"), 2, 0.25, 0.5, 0.25),
        ("h1", parse_date("01-05"), 1, 2, 1, 0.5),
    ]


def test_value_at_risk_is_second_worst_of_21_scenarios(answer):
    # Price drops of 50%, 20% and 10% on a holding currently worth 72.
    prices = make_daily_bars(BENCHMARK, *[1] * 22) + make_daily_bars(
        "AAA", 100, 50, 40, 36
    )
    actual = answer(
        "holder_value_at_risk", raw_positions=[lot(1, shares=2)], raw_prices=prices
    )
    assert actual == [("h1", 72, 14.4, 25.2)]


def test_weekend_purchase_uses_monday_benchmark_price(answer):
    benchmark_bars = [
        loaded(BENCHMARK, "01-05", open=50),
        loaded(BENCHMARK, "01-08", open=100, close=150),
    ]
    lots = [
        lot(1, "friday", bought="01-05"),
        lot(2, "saturday", bought="01-06"),
        lot(3, "early", bought="2023-12-01"),
    ]
    prices = [*benchmark_bars, loaded("AAA", "01-09", close=12)]
    assert answer(
        "holder_benchmark_ranking", raw_positions=lots, raw_prices=prices
    ) == [
        ("friday", 1, 10, 12, 30, 0.4, 2),
        ("saturday", 1, 10, 12, 15, 0.8, 1),
    ]


def test_rolling_mean_and_volatility_require_full_window(answer):
    # Alternating closes of 1 and 2 give ten returns of 1 and ten of -0.5, each 0.75 from their mean.
    columns = ("date", "mean_20", "mean_50", "high_52w", "low_52w", "volatility_20")
    actual = [
        row[1:]
        for row in answer(
            "rolling_price_figures",
            *columns,
            raw_prices=make_daily_bars("AAA", *[1, 2] * 10, 1),
        )
    ]
    assert actual[0] == (None, None, 1, 1, None)
    annualized_volatility = round(math.sqrt(20 * 0.75**2 / 19 * 252), 9)
    assert actual[18:] == [
        (None, None, 2, 1, None),
        (1.5, None, 2, 1, None),
        (1.5, None, 2, 1, annualized_volatility),
    ]
