"""Schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()

# Metadata key for an inferred column's original name in the source files.
SOURCE_NAME = "source_name"


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `columns`, all nullable."""
    base_fields = [
        (field.name, field.dataType) for schema in base_schemas for field in schema
    ]
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in [*base_fields, *columns.items()]
        ]
    )


def source_name(column: StructField) -> str:
    """Return the column's name in the source files."""
    return column.metadata.get(SOURCE_NAME, column.name)


def is_inferred(schema: StructType) -> bool:
    """Return whether the schema is inferred from files rather than declared."""
    return not schema or any(SOURCE_NAME in column.metadata for column in schema)


BAR = build_schema(
    ticker=STRING,
    date=DATE,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=BIGINT,
)
BAR_VALUES = ("open", "high", "low", "close", "volume")
PRICE_VALUES = ("open_price", "high_price", "low_price", "close_price", "traded_volume")

# Each row's source file, relative to the landing root, and its load timestamp as UTC wall-clock time.
LINEAGE = build_schema(metafile_name=STRING, metafile_modified=TIMESTAMP_NTZ)
RAW_PRICE = build_schema(BAR, LINEAGE)
LEDGER = build_schema(build_schema(target_schema=STRING, target_table=STRING), LINEAGE)

# For a lot, close_price and close_date are the sale price and sale date.
LOT = build_schema(
    id=BIGINT,
    holder=STRING,
    account=STRING,
    sym=STRING,
    shares=DOUBLE,
    buy_date=DATE,
    buy_price=DOUBLE,
    close_price=DOUBLE,
    close_date=DATE,
    last_edited=TIMESTAMP,
)
EDITED_LOT = build_schema(build_schema(row_no=BIGINT), LOT)
EXCLUSION = build_schema(delisted_tickers=STRING)

LANDED_BAR = build_schema(build_schema(file_path=STRING), BAR)
LANDED_LINE = build_schema(file_path=STRING, line_no=BIGINT, line=STRING)

QUOTE = build_schema(
    ticker=STRING, open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=DOUBLE
)
WIDE_REPLY = build_schema(reply_id=BIGINT, date=TIMESTAMP_NTZ, quotes=ArrayType(QUOTE))
EOD_REPLY = build_schema(reply_id=BIGINT, ticker=STRING, body=STRING)
LISTING_DOCUMENT = build_schema(payload_id=BIGINT, body=STRING)
COMPANY_PROFILE = build_schema(
    ticker=STRING,
    fast_market_cap=DOUBLE,
    info_market_cap=DOUBLE,
    sector=STRING,
    industry=STRING,
)
FETCH_CONFIG = build_schema(
    run_id=BIGINT,
    tickers=ArrayType(STRING),
    start_date=DATE,
    end_date=DATE,
    period=STRING,
    bar_interval=STRING,
    auto_adjust=BOOLEAN,
    full_refresh=BOOLEAN,
)
