"""The staging layer: typed lots, and the append-only price table deduplicated by ticker and date.

Each model is available as both a function and a SQL view definition, built from the same expressions.
"""

import itertools
import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from lotbook.functions.numbers import is_set, nan_as_null
from lotbook.sources.frames import create_small_df

# Rows without an open price are dropped before deduplication, so they never supersede an older, valid version.
HAS_OPEN = is_set("open")

# Deduplication keeps the greatest version of a bar by these fields: load time, then file name,
# then the values themselves as tie-breakers, which makes the result independent of row order.
VERSION_ORDER = f"""
    metafile_modified, metafile_name, open, {nan_as_null("high")} AS high,
    {nan_as_null("low")} AS low, {nan_as_null("close")} AS close, volume"""

# Aggregates that select the current version of a bar, and the current version of the latest bar.
WINNING_VERSION = f"max(struct({VERSION_ORDER}))"
NEWEST_VERSION = f"max(struct(date, {VERSION_ORDER}))"

# Tickers above this row count (about 40 years of trading days) are mostly duplicates. The list of them is broadcast.
CROWDED_ROWS = 10_000
MAX_SKEWED_TICKERS = 10_000

# Each task sorts its versions, which takes about 250 bytes of memory per row.
ROWS_PER_PART = 250_000
PARTS_PER_TASK = 3

STAGED_PRICE_COLUMNS = (
    "CAST(ticker AS STRING) AS ticker",
    "CAST(date AS DATE) AS date",
    "CAST(bar.open AS DOUBLE) AS open_price",
    "CAST(bar.high AS DOUBLE) AS high_price",
    "CAST(bar.low AS DOUBLE) AS low_price",
    "CAST(bar.close AS DOUBLE) AS close_price",
    "CAST(bar.volume AS BIGINT) AS traded_volume",
    "CAST(bar.metafile_name AS STRING) AS metafile_name",
    "CAST(bar.metafile_modified AS TIMESTAMP_NTZ) AS metafile_modified",
)

STAGED_LOT_COLUMNS = (
    "CAST(id AS BIGINT) AS id",
    "CAST(holder AS STRING) AS holder",
    "CAST(account AS STRING) AS account",
    "CAST(sym AS STRING) AS ticker",
    f"{nan_as_null('CAST(shares AS DOUBLE)')} AS shares",
    "CAST(buy_date AS DATE) AS buy_date",
    f"{nan_as_null('CAST(buy_price AS DOUBLE)')} AS buy_price",
    "CAST(close_date AS DATE) AS close_date",
    f"{nan_as_null('CAST(close_price AS DOUBLE)')} AS close_price",
    "CAST(last_edited AS TIMESTAMP) AS last_edited",
)

STAGE_PRICES_SQL = f"""
SELECT {", ".join(STAGED_PRICE_COLUMNS)}
FROM (SELECT ticker, date, {WINNING_VERSION} AS bar FROM {{raw_prices}} WHERE {HAS_OPEN} GROUP BY ticker, date)
"""

STAGE_LOTS_SQL = f"""
SELECT {", ".join(STAGED_LOT_COLUMNS)}
FROM {{raw_lots}}
WHERE sym NOT IN (SELECT delisted_tickers FROM {{exclusions}})
"""


def stage_prices(raw_prices: DataFrame) -> DataFrame:
    """Deduplicate prices, keeping the full record and lineage of each bar's current version.

    Using an aggregate lets each task deduplicate its own rows before the shuffle, so even a heavily
    duplicated bar sends only one row per map task to the final aggregation.
    """
    return _deduplicate_bars(raw_prices).selectExpr(*STAGED_PRICE_COLUMNS)


def get_candidate_versions(raw_prices: DataFrame) -> DataFrame:
    """Return (ticker, date, bar) rows, where the greatest `bar` per ticker and date is the current version.

    Intended for jobs that control their own partitioning to co-locate adjacent bars. Only skewed tickers
    are pre-aggregated, so that a heavily duplicated bar cannot overload a single task.
    """
    versions = raw_prices.filter(HAS_OPEN).selectExpr(
        "ticker", "date", f"struct({VERSION_ORDER}) AS bar"
    )
    counts = (
        raw_prices.groupBy("ticker")
        .count()
        .filter(f"count > {CROWDED_ROWS}")
        .orderBy(desc("count"), "ticker")
    )
    hot_keys = broadcast(
        counts.limit(MAX_SKEWED_TICKERS).selectExpr("ticker AS _crowded")
    )
    skewed, unskewed = (
        versions.join(hot_keys, expr("ticker <=> _crowded"), how)
        for how in ("left_semi", "left_anti")
    )
    return unskewed.union(skewed.groupBy("ticker", "date").agg(F.max("bar")))


def group_bars_by_period(
    versions: DataFrame, raw_prices: DataFrame, period: str
) -> GroupedData:
    """Group versions by ticker and date, using a shuffle that also suits writing a table partitioned by `period`.

    `period` is a SQL expression for the period's start date. Each period is hashed by ticker into buckets according
    to its row count in `raw_prices`. Buckets are assigned to partitions in contiguous ranges, and the partition
    count scales with the row count, so each task can sort in memory regardless of table size.
    """
    spark = versions.sparkSession
    period_key = f"unix_date(CAST({period} AS DATE))"
    counts = dict(
        sorted(
            raw_prices.groupBy(expr(period_key)).count().collect(),
            key=lambda row: row[0] or 0,
        )
    )
    total_rows = sum(counts.values()) or 1
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_rows / (PARTS_PER_TASK * ROWS_PER_PART)),
    )
    offsets = itertools.accumulate(counts.values(), initial=0)
    period_ranges = create_small_df(
        spark,
        zip(counts, offsets, counts.values()),
        "_day int, _start long, _size long",
    )
    num_buckets = f"ceil(_size / {ROWS_PER_PART})"
    partition_id = f"int((_start + pmod(xxhash64(ticker), {num_buckets}) * (_size DIV {num_buckets})) * {num_partitions} DIV {total_rows})"
    with_ranges = versions.join(
        broadcast(period_ranges), expr(f"{period_key} <=> _day")
    )
    with_partition_id = with_ranges.selectExpr(
        *versions.columns, f"{period} AS _period", f"{partition_id} AS _task"
    )
    return with_partition_id.repartitionById(num_partitions, "_task").groupBy(
        "_period", "ticker", "date", "_task"
    )


def stage_opens_and_closes(raw_prices: DataFrame) -> DataFrame:
    """Return the open and close prices of `stage_prices`, clustered by ticker for better compression."""
    # Volume is the last tie-breaker, so dropping it does not change which prices are selected.
    versions = get_candidate_versions(raw_prices).withColumn(
        "bar", col("bar").dropFields("volume")
    )
    deduped = (
        versions.repartition("ticker")
        .groupBy("ticker", "date")
        .agg(expr("max(bar) AS bar"))
    )
    return deduped.selectExpr(
        "ticker", "date", "bar.open AS open_price", "bar.close AS close_price"
    )


def current_versions(raw_prices: DataFrame) -> DataFrame:
    """Return the rows of `stage_prices` with the raw column names, so they can be deduplicated against new loads.

    Each date spans only a few partitions, so the output can be written partitioned by date without another shuffle.
    """
    deduped = group_bars_by_period(
        get_candidate_versions(raw_prices), raw_prices, "date"
    ).agg(expr("max(bar) AS bar"))
    return deduped.selectExpr("ticker", "date", "bar.*").select(raw_prices.columns)


def stage_lots(raw_lots: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Cast lot columns and drop excluded symbols. Null symbols are also dropped unless `exclusions` is empty.

    Spark broadcasts the exclusion list, which is maintained manually and does not grow with the data.
    """
    is_excluded = col("sym").isin(exclusions.select("delisted_tickers"))
    return raw_lots.filter(~is_excluded).selectExpr(*STAGED_LOT_COLUMNS)


def _deduplicate_bars(raw_prices: DataFrame) -> DataFrame:
    return (
        raw_prices.filter(HAS_OPEN)
        .groupBy("ticker", "date")
        .agg(expr(f"{WINNING_VERSION} AS bar"))
    )
