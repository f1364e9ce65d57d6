"""Rolling and exponentially weighted indicators per ticker and day, from positive closes with non-null dates.

Spark has no recursive window functions and recomputes sliding frames for every row, so a one-year
frame costs several times the rest of the job. Instead, Spark collects each ticker's series into arrays
and distributes them, and NumPy processes each batch on the executors.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotbook.conventions import TRADING_DAYS_PER_YEAR
from lotbook.operators.series import Batches, slice_batches, collect_ticker_series

MOVING_AVERAGE_WINDOWS = (20, 50, 200)
VOLATILITY_WINDOW = 20
DAYS_IN_52_WEEKS = 364

# EWMA decay factors: the weight given to the previous average at each bar.
CLOSE_DECAY = 0.9
VARIANCE_DECAY = 0.94


def compute_rolling_indicators(closes: DataFrame) -> DataFrame:
    """Compute trailing moving averages, 52-week range and annualised volatility, including the current bar."""
    columns = [
        *(f"mean_{window}" for window in MOVING_AVERAGE_WINDOWS),
        "high_52w",
        "low_52w",
        f"volatility_{VOLATILITY_WINDOW}",
    ]
    return collect_ticker_series(closes).mapInArrow(
        _compute_rolling_batches, _build_indicator_schema(columns)
    )


def compute_ewma_indicators(closes: DataFrame) -> DataFrame:
    """Compute the EWMA of the close, and annualised volatility from the EWMA of squared returns."""
    return collect_ticker_series(closes).mapInArrow(
        _compute_ewma_batches,
        _build_indicator_schema(["smoothed_close", "smoothed_volatility"]),
    )


class _BarBatch:
    """A batch of ticker series flattened into arrays. `step` is each bar's zero-based index within its ticker."""

    def __init__(self, batch: pa.RecordBatch):
        self.owner = batch["date"].value_parent_indices().to_numpy()
        self.keys = {
            "ticker": batch["ticker"].take(self.owner),
            "date": batch["date"].flatten(),
        }
        self.close = batch["close"].flatten().to_numpy()
        self.place = np.arange(len(self.close))
        self.step = self.place - np.searchsorted(self.owner, self.owner)
        self.returns = np.where(
            self.step > 0, self.close / np.roll(self.close, 1) - 1, np.nan
        )

    def reduced(
        self, ufunc: np.ufunc, values: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        """Reduce `values` with `ufunc` over each bar's window, from its `window_starts` index through the bar."""
        bounds = np.column_stack([window_starts, self.place + 1]).ravel()
        return ufunc.reduceat(values, bounds[:-1])[::2]

    def mean(self, values: np.ndarray, window: int) -> np.ndarray:
        sums = self.reduced(np.add, values, np.maximum(self.place - window + 1, 0))
        return np.where(self.step >= window - 1, sums / window, np.nan)

    def smoothed(self, values: np.ndarray, decay: float, first_step: int) -> np.ndarray:
        """Compute the EWMA seeded at `first_step`, vectorising each step across all tickers."""
        ewma = values.copy()
        indices_by_step = np.split(
            np.argsort(self.step, kind="stable"), np.bincount(self.step).cumsum()
        )
        for indices in indices_by_step[first_step + 1 :]:
            ewma[indices] = decay * ewma[indices - 1] + (1 - decay) * values[indices]
        return ewma

    def beside(self, indicators: dict[str, np.ndarray]) -> pa.RecordBatch:
        """Build a record batch of ticker, date and the indicator columns, converting NaN to null."""
        columns = {
            name: pa.array(values, from_pandas=True)
            for name, values in indicators.items()
        }
        return pa.record_batch(self.keys | columns)


def _compute_rolling_batches(batches: Batches) -> Batches:
    for bars in map(_BarBatch, slice_batches(batches)):
        # Encode ticker and date in one sort key, so a single search finds every 52-week window's first bar.
        sort_keys = (bars.owner << 33) + bars.keys["date"].cast(pa.int32()).to_numpy()
        window_starts = np.searchsorted(sort_keys, sort_keys - DAYS_IN_52_WEEKS)
        mean_return = bars.mean(bars.returns, VOLATILITY_WINDOW)
        sum_of_squares = sum(
            (np.roll(bars.returns, lag) - mean_return) ** 2
            for lag in range(VOLATILITY_WINDOW)
        )
        yield bars.beside(
            {
                **{
                    f"mean_{window}": bars.mean(bars.close, window)
                    for window in MOVING_AVERAGE_WINDOWS
                },
                "high_52w": bars.reduced(np.maximum, bars.close, window_starts),
                "low_52w": bars.reduced(np.minimum, bars.close, window_starts),
                f"volatility_{VOLATILITY_WINDOW}": _annualised_volatility(
                    sum_of_squares / (VOLATILITY_WINDOW - 1)
                ),
            }
        )


def _compute_ewma_batches(batches: Batches) -> Batches:
    for bars in map(_BarBatch, slice_batches(batches)):
        ewma_close = bars.smoothed(bars.close, CLOSE_DECAY, first_step=0)
        ewma_variance = bars.smoothed(bars.returns**2, VARIANCE_DECAY, first_step=1)
        yield bars.beside(
            {
                "smoothed_close": ewma_close,
                "smoothed_volatility": _annualised_volatility(ewma_variance),
            }
        )


def _annualised_volatility(daily_variance: np.ndarray) -> np.ndarray:
    return np.sqrt(TRADING_DAYS_PER_YEAR * daily_variance)


def _build_indicator_schema(indicator_cols: list[str]) -> str:
    return ", ".join(
        ["ticker string", "date date", *(f"{name} double" for name in indicator_cols)]
    )
