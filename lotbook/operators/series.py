"""Per-ticker time series as arrays, for daily calculations on every lot.

Joining lots to bars row by row and then regrouping by holder would shuffle one row per lot and
day. Instead, each lot is shuffled as a single row of arrays and exploded into daily rows only in the
task that aggregates them. An array has at most one element per calendar day.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lotbook.operators.joins import KeySalter

# Input and output type of functions that process a partition as Arrow batches.
Batches = Iterator[pa.RecordBatch]

SERIES_PER_SLICE = 256


def collect_ticker_series(bars: DataFrame) -> DataFrame:
    """Collect bars into one row per ticker, with `date` and each value column as an array sorted by date."""
    fields = ["date", *_value_columns(bars)]
    series = bars.groupBy("ticker").agg(
        expr(f"sort_array(collect_list(struct({', '.join(fields)}))) AS bars")
    )
    return series.selectExpr("ticker", *(f"bars.{name}" for name in fields))


def join_ticker_series(
    lots: DataFrame,
    bars: DataFrame,
    since: str | None = None,
    until: str = "NULL",
    key: str = "id",
) -> DataFrame:
    """Left-join each lot to its ticker's series, which is null if the ticker has no bars.

    `since` and `until` are SQL expressions over the lot that slice the series to an inclusive date range.
    A SQL NULL gives an empty series for `since` and no upper bound for `until`. `key` identifies a lot
    within a ticker. `bars` must be unique by ticker and date, with no nulls in either column.
    """
    salter = KeySalter(lots, "ticker")
    joined = salter.fan_out(
        salter.spread(lots, by=key), collect_ticker_series(bars)
    ).drop("salt")
    if since is None:
        return joined
    with_bounds = joined.selectExpr(
        "*",
        f"IF({since} IS NULL, size(date), {_count_dates_sql(f'< {since}')}) AS _before",
        f"IF({until} IS NULL, size(date), {_count_dates_sql(f'<= {until}')}) AS _through",
    )
    array_cols = ["date", *_value_columns(bars)]
    slice_exprs = (
        f"slice({name}, _before + 1, greatest(_through - _before, 0)) AS {name}"
        for name in array_cols
    )
    return with_bounds.selectExpr(*lots.columns, *slice_exprs)


def repartition_by_holder(
    lot_series: DataFrame, lots: DataFrame, key: str = "id"
) -> DataFrame:
    """Repartition by holder so that daily rows are partially aggregated before the next shuffle.

    `lots` provides the row count per holder; large holders are salted across several partitions.
    """
    salter = KeySalter(lots, "holder")
    return salter.dealt(salter.spread(lot_series, by=key)).drop("salt")


def explode_series(
    lot_series: DataFrame, *array_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Explode parallel arrays into one row per element. With `keep_empty`, null or empty arrays give a row of nulls."""
    names = ", ".join(array_cols)
    explode_sql = (
        f"{'explode_outer' if keep_empty else 'explode'}(arrays_zip({names})) AS _entry"
    )
    return lot_series.selectExpr(f"* EXCEPT ({names})", explode_sql).selectExpr(
        "* EXCEPT (_entry)", "_entry.*"
    )


def slice_batches(batches: Batches) -> Batches:
    """Split batches into smaller slices, since a row of arrays uses hundreds of times the memory of a scalar row."""
    for batch in batches:
        yield from (
            batch.slice(start, SERIES_PER_SLICE)
            for start in range(0, len(batch), SERIES_PER_SLICE)
        )


def _count_dates_sql(comparison: str) -> str:
    """Build a SQL binary search that counts the leading elements of the sorted `date` array matching `comparison`."""
    bits = "sequence(CAST(log2(size(date)) AS INT) + 1, 0, -1)"
    candidate = "found + shiftleft(1, bit)"
    return f"aggregate({bits}, 0, (found, bit) -> IF(get(date, {candidate} - 1) {comparison}, {candidate}, found))"


def _value_columns(bars: DataFrame) -> list[str]:
    return [name for name in bars.columns if name not in ("ticker", "date")]
