"""Plan provider requests for price bars and filter the responses to the requested windows.

A plan has one row per request: a `ticker` and the inclusive `window_start` and `window_end`. A null
start requests the ticker's full history.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, expr

from lotbook.functions.dates import date_literal
from lotbook.functions.market import provider_of
from lotbook.operators.joins import KeySalter, lookup
from lotbook.operators.numbering import with_row_numbers
from lotbook.schemas import BAR_VALUES

DEFAULT_PERIOD = "5d"
PREVIEW_ROWS = 5
TICKERS_PER_WIDE_REQUEST = 100
TICKER_LIST_AGGS = (
    "sort_array(collect_list(ticker)) AS tickers",
    "count(*) AS ticker_count",
)

# A look-back period: a count of calendar days, months or years.
PERIOD_PATTERN = r"\A([0-9]{1,3})(d|mo|y)\z"


def get_held_tickers(lots: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers across all lots, including sold lots."""
    return lots.filter("ticker IS NOT NULL").select("ticker").distinct()


def build_incremental_plan(
    tickers: DataFrame, watermarks: DataFrame, today: dt.date
) -> DataFrame:
    """Plan a request from each ticker's watermark (inclusive), or for its full history if it has none."""
    joined = tickers.join(watermarks, "ticker", "left")
    return joined.selectExpr(
        "ticker", "max_date AS window_start", f"{date_literal(today)} AS window_end"
    )


def build_full_history_plan(tickers: DataFrame, today: dt.date) -> DataFrame:
    """Plan a full-history request for each ticker."""
    return tickers.selectExpr(
        "ticker",
        "CAST(NULL AS DATE) AS window_start",
        f"{date_literal(today)} AS window_end",
    )


def build_fetch_groups(tickers: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Collect tickers into one list per mode and request start date, latest watermark first.

    Mode 'incremental' groups tickers by watermark, and 'full_refresh' puts them all in one group.
    Each list must fit in a single row; use `build_provider_requests` for lists of bounded size.
    """
    groups = (
        _expand_fetch_modes(tickers, watermarks)
        .groupBy("mode", "max_date")
        .agg(*map(expr, TICKER_LIST_AGGS))
    )
    return groups.orderBy(desc_nulls_last("max_date"), desc("mode"))


def build_provider_requests(
    tickers: DataFrame,
    watermarks: DataFrame,
    today: dt.date,
    wide_size: int = TICKERS_PER_WIDE_REQUEST,
) -> DataFrame:
    """Build each mode's requests: one ticker each for the end-of-day provider, up to `wide_size` for the other.

    Tickers with the same provider and window are batched in ascending order.
    """
    if wide_size < 1:
        raise ValueError("a request must have room for a ticker")
    group_keys = ["mode", "provider", "window_start"]
    requests = _expand_fetch_modes(tickers, watermarks).selectExpr(
        "ticker",
        "mode",
        f"{provider_of('ticker')} AS provider",
        "max_date AS window_start",
    )
    numbered = with_row_numbers(
        requests, "place", ["ticker"], within=group_keys
    ).selectExpr(
        "*",
        f"{date_literal(today)} AS window_end",
        f"(place - 1) DIV IF(provider = 'eod', 1, {wide_size}) + 1 AS request_no",
    )
    return numbered.groupBy(*group_keys, "window_end", "request_no").agg(
        *map(expr, TICKER_LIST_AGGS)
    )


def _expand_fetch_modes(tickers: DataFrame, watermarks: DataFrame) -> DataFrame:
    modes = (
        "stack(2, 'incremental', max_date, 'full_refresh', NULL) AS (mode, max_date)"
    )
    return tickers.join(watermarks, "ticker", "left").selectExpr("ticker", modes)


def build_request_plan(configs: DataFrame, today: dt.date) -> DataFrame:
    """Build one request per run and distinct ticker, with its provider, window and `mode`.

    The mode is 'dates' if both dates are set, otherwise 'period' for a look-back period or 'max', and
    otherwise 'invalid'. A run with no tickers gets one row in mode 'incremental' or 'full_refresh'.
    """
    end = date_literal(today)
    runs = configs.selectExpr(
        "run_id",
        "start_date",
        "end_date",
        "array_distinct(array_compact(tickers)) AS named",
        f"try_cast(regexp_extract(period, r'{PERIOD_PATTERN}', 1) AS INT) AS amount",
        f"regexp_extract(period, r'{PERIOD_PATTERN}', 2) AS unit",
        """CASE WHEN (size(named) > 0) IS NOT TRUE THEN IF(full_refresh, 'full_refresh', 'incremental')
                WHEN start_date IS NOT NULL AND end_date IS NOT NULL THEN 'dates'
                WHEN amount IS NOT NULL OR period = 'max' THEN 'period'
                ELSE 'invalid' END AS mode""",
    )
    look_back = f"""CASE unit WHEN 'd' THEN date_sub({end}, amount)
                              WHEN 'mo' THEN add_months({end}, -amount)
                              WHEN 'y' THEN add_months({end}, -12 * amount) END"""
    return runs.selectExpr("*", "explode_outer(named) AS ticker").selectExpr(
        "run_id",
        "ticker",
        "mode",
        f"{provider_of('ticker')} AS provider",
        f"CASE mode WHEN 'dates' THEN start_date WHEN 'period' THEN {look_back} END AS window_start",
        f"CASE mode WHEN 'dates' THEN end_date WHEN 'period' THEN {end} END AS window_end",
    )


def filter_valid_requests(plan: DataFrame) -> DataFrame:
    """Return the rows from `build_request_plan` that have a ticker and a window."""
    return plan.filter("mode IN ('dates', 'period')")


def invalid_runs(plan: DataFrame) -> DataFrame:
    """Return the IDs of runs that specify tickers but have neither both dates nor a valid period."""
    return plan.filter("mode = 'invalid'").select("run_id").distinct()


def filter_requested_bars(bars: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the bars within any requested window, preserving duplicates from the provider.

    Only the longest window per ticker and start date is needed, so a ticker's windows fit in one row
    regardless of the number of requests, and overlapping requests do not introduce duplicates.
    """
    windows = (
        plan.groupBy("ticker", "window_start")
        .agg(expr("max(window_end) AS window_end"))
        .groupBy("ticker")
        .agg(expr("collect_list(struct(window_start, window_end)) AS windows"))
    )
    in_any_window = "exists(windows, span -> date BETWEEN coalesce(span.window_start, date) AND span.window_end)"
    return (
        lookup(bars, windows, ["ticker"], "inner").filter(in_any_window).drop("windows")
    )


@dataclass(frozen=True)
class BatchPreview:
    """Dry-run results for explicit runs: one row per run in `summaries`, and sample bars per run in `previews`."""

    summaries: DataFrame
    previews: DataFrame


def preview_batches(bars: DataFrame, requests: DataFrame) -> BatchPreview:
    """Count each run's tickers and bars without fetching, and preview its first bars, one per ticker and date."""
    daily_bars = (
        bars.filter("date IS NOT NULL")
        .groupBy("ticker", "date")
        .agg(
            expr("count(*) AS bars"),
            expr(f"max(struct({', '.join(BAR_VALUES)})) AS bar"),
        )
    )
    salter = KeySalter(requests, "ticker")
    in_window = "date BETWEEN coalesce(window_start, date) AND window_end"
    joined = salter.fan_out(
        salter.spread(requests, by="run_id"), daily_bars, where=in_window
    )
    per_request = joined.groupBy("run_id", "ticker", "salt").agg(
        expr("sum(bars) AS bars"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
    )
    per_run = per_request.groupBy("run_id").agg(
        expr("count(*) AS ticker_count"),
        expr("coalesce(sum(bars), 0) AS bar_count"),
        expr("min(first_date) AS first_date"),
        expr("max(last_date) AS last_date"),
    )
    row_number_sql = (
        "row_number() OVER (PARTITION BY run_id ORDER BY ticker, date) AS place"
    )
    ranked = joined.filter("date IS NOT NULL").selectExpr(
        "run_id", row_number_sql, "ticker", "date", "bar.*"
    )
    return BatchPreview(
        per_run.selectExpr("*", "bar_count > 0 AS passed"),
        ranked.filter(f"place <= {PREVIEW_ROWS}"),
    )
