"""Holdings, performance and risk queries per holder. Persisted reports use the warehouse at `store_in`, if given."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lotbook.analytics import activity, cash_flows, holdings, performance, risk
from lotbook.analytics.portfolio_scores import (
    compute_portfolio_metrics,
    score_portfolios,
)
from lotbook.operators.history import gain_loss_history
from lotbook.plans.marts import store_statements
from lotbook.queries.inputs import AS_OF, FIRST_DAY, LAST_DAY, Inputs
from lotbook.relations import BUYING_SKETCHES, DAILY_VALUES
from lotbook.sources.scratch import checkpoint


def gain_loss_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cost, value, and realised and unrealised gain per account, per holder and overall."""
    return holdings.gain_loss_rollup(Inputs(spark, data_dir).lot_values)


def top_holdings_per_holder(
    spark: SparkSession, data_dir: str, top_n: int = holdings.TOP_HOLDINGS
) -> DataFrame:
    """Return each holder's `top_n` largest holdings at the latest prices."""
    return holdings.top_holdings(
        checkpoint(holdings.open_holdings(Inputs(spark, data_dir).lot_values)), top_n
    )


def month_end_holdings(
    spark: SparkSession,
    data_dir: str,
    first_month: dt.date = FIRST_DAY,
    last_month: dt.date = LAST_DAY,
    store_in: str | None = None,
) -> DataFrame:
    """Write and return monthly statements of each account's month-end holdings and their value."""
    data = Inputs(spark, data_dir)
    return store_statements(
        data.warehouse(at=store_in), data.lots, data.closes, first_month, last_month
    )


def realised_gains_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realised gains and losses per holder and year of sale, split into short-term and long-term."""
    return holdings.realised_gains_by_year(
        Inputs(spark, data_dir).read("raw_positions")
    )


def portfolio_daily_value(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    store_in: str | None = None,
) -> DataFrame:
    """Write and return each holder's daily cost, value and benchmark value."""
    data = Inputs(spark, data_dir)
    history = gain_loss_history(data.lots, data.opens_and_closes, as_of, by_holder=True)
    return data.warehouse(at=store_in).store(
        DAILY_VALUES, performance.portfolio_daily_value(history)
    )


def portfolio_daily_value_filled(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = FIRST_DAY,
    last_day: dt.date = LAST_DAY,
) -> DataFrame:
    """Return each holder's value on every weekday, filling holidays and price gaps to avoid false dips."""
    data = Inputs(spark, data_dir)
    return performance.filled_daily_value(data.lots, data.closes, first_day, last_day)


def holder_benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank holders by the performance of their lots against an equal investment in the benchmark."""
    data = Inputs(spark, data_dir)
    return performance.benchmark_ranking(data.lot_values, data.prices)


def lot_peak_and_trough(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Return the highest close, lowest close and maximum drawdown over each lot's holding period."""
    data = Inputs(spark, data_dir)
    return performance.lot_peak_and_trough(data.lots, data.closes, as_of)


def time_weighted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's daily and cumulative time-weighted returns, which exclude the effect of cash flows."""
    data = Inputs(spark, data_dir)
    return performance.time_weighted_returns(data.lots, data.closes)


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's annualised internal rate of return."""
    return cash_flows.money_weighted_returns(Inputs(spark, data_dir).lot_values)


def sector_gain_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly market gains and losses on held lots to sectors."""
    data = Inputs(spark, data_dir)
    return performance.sector_gain_attribution(data.lots, data.closes, data.profiles)


def holder_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each holder's one-day 95% value at risk and expected shortfall."""
    data = Inputs(spark, data_dir)
    return risk.value_at_risk(risk.scenario_losses(data.lot_values, data.closes))


def approx_active_counts(
    spark: SparkSession, data_dir: str, store_in: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct buyers and symbols per month, year and overall."""
    data = Inputs(spark, data_dir)
    sketches = data.warehouse(at=store_in).store(
        BUYING_SKETCHES, activity.build_monthly_sketches(data.read("raw_positions"))
    )
    return activity.activity_by_period(sketches)


def approx_gain_percentiles(
    spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF
) -> DataFrame:
    """Compute approximate daily percentiles of the lots' value-to-cost ratio."""
    data = Inputs(spark, data_dir)
    return performance.gain_percentiles(
        gain_loss_history(data.lots, data.opens_and_closes, as_of)
    )


def portfolio_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holder's open portfolio against its peers on return, risk and diversification."""
    data = Inputs(spark, data_dir)
    open_lot_values = checkpoint(data.lot_values.filter("is_open_position"))
    losses = risk.scenario_losses(open_lot_values, data.closes)
    return score_portfolios(
        compute_portfolio_metrics(
            holdings.open_holdings(open_lot_values), losses, data.profiles
        )
    )
