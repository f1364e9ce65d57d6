"""Return series as matrices, for the linear algebra that runs inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lotbook.operators.prices import plausible_returns


def kept_returns(closes: DataFrame) -> DataFrame:
    """(ticker, date, daily_return) of the plausible returns."""
    return plausible_returns(closes).select("ticker", "date", "daily_return")


def to_epoch_days(dates: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Dates as days since 1970."""
    return dates.cast(pa.int32()).to_numpy()


def build_calendar(series: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The ascending day numbers on which any of the packed series has a return."""
    return np.sort(to_epoch_days(pc.list_flatten(series["date"]).unique()))


def build_return_matrix(
    series: pa.RecordBatch | pa.Table, calendar: np.ndarray | None = None
) -> np.ndarray:
    """One row per packed series and one column per calendar day, with 0 where a return is missing."""
    calendar = build_calendar(series) if calendar is None else calendar
    days = to_epoch_days(pc.list_flatten(series["date"]))
    owners = pc.list_parent_indices(series["date"]).to_numpy()
    returns = pc.list_flatten(series["daily_return"]).to_numpy()
    columns = np.searchsorted(calendar, days)
    known = calendar.take(columns, mode="clip") == days
    matrix = np.zeros((len(series), len(calendar)))
    matrix[owners[known], columns[known]] = returns[known]
    return matrix
