"""Queries for ticker price statistics."""

from pyspark.sql import DataFrame, SparkSession

from lotbook.analytics import indicators, markets, risk
from lotbook.conventions import BENCHMARK
from lotbook.queries.inputs import Inputs


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and growth per ticker, and rank each day's movers."""
    return markets.daily_returns(Inputs(spark, data_dir).closes)


def rolling_price_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, the 52-week range and rolling volatility per ticker and day."""
    return indicators.compute_rolling_indicators(Inputs(spark, data_dir).closes)


def smoothed_price_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted (EWMA) close and volatility per ticker and day."""
    return indicators.compute_ewma_indicators(Inputs(spark, data_dir).closes)


def resampled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return markets.resample_bars(Inputs(spark, data_dir).prices)


def ticker_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each ticker's beta, alpha, correlation and volatility against the benchmark."""
    return risk.ticker_betas(Inputs(spark, data_dir).closes, benchmark)


def top_symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the most held tickers."""
    data = Inputs(spark, data_dir)
    return risk.correlation_matrix(data.closes, risk.most_held_tickers(data.lots))
