"""Test staging, valuation, rules, exposure and fetch planning against a small hand-calculated portfolio."""

import datetime as dt

import pytest

from lotbook.analytics.repairs import split_adjusted_closes
from lotbook.operators import exposure, fetching
from lotbook.operators.prices import get_latest_bars, get_price_watermarks, price_table
from lotbook.operators.staging import stage_lots, stage_prices
from lotbook.operators.tickers import company_profiles
from lotbook.operators.valuation import value_lots
from lotbook.schemas import COMPANY_PROFILE, EXCLUSION, LOT, RAW_PRICE
from lotbook.sources.frames import create_small_df
from tests.samples import NAN, parse_date, make_df, loaded, lot, rows

AS_OF = parse_date("01-08")

PRICES = [
    loaded("AAA", "01-02", 10, 11),
    loaded("AAA", "01-03", 11, 12),
    loaded("AAA", "01-03", 11, 13, load=2),
    loaded("AAA", "01-04", 13, 14),
    loaded("AAA", "01-04", None, 99, load=2),
    loaded("AAA", "01-08", 14, 16, load=2),
    loaded("BBB", "01-02", 50, 48),
    loaded("BBB", "01-03", 48, 45),
    loaded("CSPX.AS", "01-02", 100, 110),
    loaded("CSPX.AS", "01-03", 125, 120),
    loaded("CSPX.AS", "01-08", 140, 150, load=2),
]

LOTS = [
    lot(1, "h1", "AAA", 10, "01-02", 10),
    lot(2, "h1", "AAA", 5, "01-03", 12, 15, "01-04"),
    lot(3, "h2", "AAA", 2, "01-06", 14),
    lot(4, "h2", "CCC", 4, "01-02", 25),
    lot(5, "h2", "GONE", 100, "01-02", 8),
    lot(6, "h1", "BBB", 1, "01-02", 50, 47),
    lot(7, "h2", "BBB", 2, "01-03", 48, None, "01-02"),
    lot(8, None, None, 1, "01-02", 5),
]


@pytest.fixture
def raw_prices(spark):
    return make_df(spark, PRICES, RAW_PRICE)


@pytest.fixture
def raw_lots(spark):
    return make_df(spark, LOTS, LOT)


@pytest.fixture
def lots(spark, raw_lots):
    return stage_lots(raw_lots, create_small_df(spark, [("GONE",)], EXCLUSION))


def test_stage_prices_keeps_latest_load_with_non_null_open(raw_prices):
    closes = rows(
        stage_prices(raw_prices).filter("ticker = 'AAA'"), "date", "close_price"
    )
    assert [close for _, close in closes] == [11, 13, 14, 16]


def test_duplicates_within_load_are_ranked_by_file_then_value(spark):
    duplicates = [
        loaded("AAA", "01-02", 99, 1, metafile_name="a"),
        loaded("AAA", "01-02", 10, NAN, metafile_name="b"),
        loaded("AAA", "01-02", 10, -3, metafile_name="b"),
        loaded("AAA", "01-02", NAN, 50, metafile_name="c"),
    ]
    for input_rows in (duplicates, duplicates[::-1] * 2):
        assert rows(
            stage_prices(make_df(spark, input_rows, RAW_PRICE)), "close_price"
        ) == [(-3,)]


def test_each_ticker_has_one_latest_bar(raw_prices):
    expected = [
        ("AAA", parse_date("01-08")),
        ("BBB", parse_date("01-03")),
        ("CSPX.AS", parse_date("01-08")),
    ]
    assert (
        rows(price_table(raw_prices).filter("is_latest_price"), "ticker", "date")
        == expected
    )
    assert rows(get_latest_bars(raw_prices), "ticker", "date") == expected


@pytest.mark.parametrize(
    "excluded, kept", [(["GONE", "GONE"], 6), (["gone"], 7), ([], 8), ([None], 0)]
)
def test_exclusions_follow_sql_not_in_null_semantics(spark, raw_lots, excluded, kept):
    assert (
        stage_lots(raw_lots, create_small_df(spark, zip(excluded), EXCLUSION)).count()
        == kept
    )


def test_lots_are_valued_at_sale_price_or_latest_close(lots, raw_prices):
    valued_df = value_lots(lots, get_latest_bars(raw_prices))
    assert rows(
        valued_df,
        "id",
        "cost_basis",
        "last_price",
        "last_date",
        "gain_loss",
        "is_open_position",
    ) == [
        (1, 100, 16, parse_date("01-08"), 60, True),
        (2, 60, 15, parse_date("01-04"), 15, False),
        (3, 28, 16, parse_date("01-08"), 4, True),
        (4, 100, None, None, None, True),
        (6, 50, 47, parse_date("01-03"), -3, False),
        (7, 96, 45, parse_date("01-02"), -6, True),
    ]


def test_dashboard_uses_cost_basis_and_includes_delisted_symbols(raw_lots):
    dashboard = exposure.build_dashboard(raw_lots)
    assert rows(dashboard.headline) == [(1078, 5, 4, 2, "$1,078")]
    assert rows(dashboard.top_symbols, "rank", "sym", "open_market_value") == [
        (1, "GONE", 800),
        (2, "AAA", 128),
        (3, "CCC", 100),
        (4, "BBB", 50),
    ]


def test_dashboard_applies_holder_filter_and_top_n(raw_lots):
    dashboard = exposure.build_dashboard(raw_lots, holders=["h1"], top_n=1)
    assert rows(dashboard.top_symbols, "sym", "open_market_value", "total_value") == [
        ("AAA", 100, 150)
    ]
    assert [row.holder for row in dashboard.holders.collect()] == ["h1", "h2"]
    assert exposure.build_dashboard(raw_lots, holders=[]).top_symbols.isEmpty()
    for invalid_top_n in (0, 51):
        with pytest.raises(ValueError, match="from 1 to 50"):
            exposure.build_dashboard(raw_lots, top_n=invalid_top_n)


def test_fetch_groups_are_sorted_newest_first_and_request_size_is_limited(
    lots, raw_prices
):
    tickers = fetching.get_held_tickers(lots)
    watermarks = get_price_watermarks(raw_prices)
    assert [
        tuple(group)[:3]
        for group in fetching.build_fetch_groups(tickers, watermarks).collect()
    ] == [
        ("incremental", parse_date("01-08"), ["AAA"]),
        ("incremental", parse_date("01-03"), ["BBB"]),
        ("incremental", None, ["CCC"]),
        ("full_refresh", None, ["AAA", "BBB", "CCC"]),
    ]
    requests = fetching.build_provider_requests(
        tickers, watermarks, AS_OF, wide_size=2
    ).filter("mode = 'full_refresh'")
    assert rows(requests, "request_no", "tickers") == [
        (1, ["AAA", "BBB"]),
        (2, ["CCC"]),
    ]


def test_historical_closes_are_adjusted_for_splits_but_not_spikes_or_crashes(spark):
    closes = [80, 80, 40, 40, 400, 40, 40, 16, 16, 48, 48]
    bars = [
        ("A", parse_date(f"01-{10 + day_offset}"), close)
        for day_offset, close in enumerate(closes)
    ]
    adjusted_df = split_adjusted_closes(
        create_small_df(spark, bars, "ticker string, date date, close double")
    )
    expected = [120, 120, 120, 120, 1200, 120, 120, 48, 48, 48, 48]
    assert [
        close for _, close in rows(adjusted_df, "date", "adjusted_close")
    ] == pytest.approx(expected)


def test_price_drops_between_common_split_ratios_are_not_treated_as_splits(spark):
    lows = {"crash": 18.2, "deeper crash": 13.4, "ninefold": 11.1, "split": 20.4}
    bars = [
        (ticker, parse_date(f"01-1{n}"), 100 if n < 2 else low)
        for ticker, low in lows.items()
        for n in range(4)
    ]
    adjusted_df = split_adjusted_closes(
        create_small_df(spark, bars, "ticker string, date date, close double")
    )
    assert rows(adjusted_df.dropna(), "ticker", "split_ratio") == [("split", 5)]


def test_market_cap_bounds_are_inclusive(spark):
    caps = [None, NAN, -1, 249_999_999, 250e6, 2e9, 10e9, 200e9]
    df = make_df(
        spark,
        [{"ticker": str(n), "fast_market_cap": cap} for n, cap in enumerate(caps)],
        COMPANY_PROFILE,
    )
    cap_classes = [
        cap_class
        for _, cap_class in rows(company_profiles(df), "ticker", "market_cap_class")
    ]
    assert cap_classes == [
        None,
        None,
        "micro",
        "micro",
        "small",
        "mid",
        "large",
        "mega",
    ]
