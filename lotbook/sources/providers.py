"""Parsers for the two price providers' responses and the regulator's company listing.

The wide-format provider returns multiple tickers per response. The end-of-day (EOD) provider returns
a JSON array for a single ticker.
"""

from pyspark.sql import DataFrame

from lotbook.functions.json import (
    STRICT_OPTIONS,
    json_as,
    json_items,
    parse_json_strict,
)
from lotbook.functions.market import is_eod_ticker
from lotbook.functions.numbers import is_set
from lotbook.functions.parsing import cell_as
from lotbook.schemas import BAR_VALUES

# Fields extracted from each record of an EOD response, mapped to their SQL types.
EOD_RECORD = {
    "date": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "adjusted_close": "double",
    "volume": "bigint",
}


def parse_wide_bars(replies_df: DataFrame) -> DataFrame:
    """Return one bar per complete quote, dropping the NaN quotes of tickers that did not trade."""
    is_complete = " AND ".join(["ticker IS NOT NULL", *map(is_set, BAR_VALUES)])
    quotes_df = replies_df.selectExpr("reply_id", "date", "inline(quotes)").filter(
        is_complete
    )
    return quotes_df.selectExpr(
        "reply_id",
        "ticker",
        "CAST(date AS DATE) AS date",
        "open",
        "high",
        "low",
        "close",
        "try_cast(round(volume) AS BIGINT) AS volume",
    )


def parse_eod_bars(replies_df: DataFrame) -> DataFrame:
    """Return one bar per JSON object in each valid response, using the adjusted close as `close`.

    The other values are unadjusted. Missing or mistyped values become null without dropping the bar.
    """
    items_df = replies_df.selectExpr(
        "reply_id", "ticker", f"explode({json_items('body')}) AS item"
    )
    record_schema = ", ".join(f"{name} VARIANT" for name in EOD_RECORD)
    records_df = items_df.filter("startswith(item, '{')").selectExpr(
        "reply_id",
        "ticker",
        f"inline(array(from_json(item, '{record_schema}', {STRICT_OPTIONS})))",
    )
    value_exprs = (
        f"{json_as(name, data_type)} AS {name}"
        for name, data_type in EOD_RECORD.items()
    )
    return records_df.selectExpr("reply_id", "ticker", *value_exprs).withColumnRenamed(
        "adjusted_close", "close"
    )


def find_malformed_replies(replies_df: DataFrame) -> DataFrame:
    """Return the EOD responses whose body is not a valid JSON array, with a `reason` column."""
    reason_expr = f"""CASE WHEN coalesce(trim(body), '') = '' THEN 'no_body'
                      WHEN {parse_json_strict("body", "STRING")} IS NULL AND trim(body) != 'null' THEN 'malformed'
                      ELSE 'not_an_array' END AS reason"""
    malformed_df = replies_df.filter(
        f"{parse_json_strict('body', 'ARRAY<STRING>')} IS NULL"
    )
    return malformed_df.selectExpr("reply_id", "ticker", "body", reason_expr)


def parse_provider_bars(
    wide_replies_df: DataFrame, eod_replies_df: DataFrame
) -> DataFrame:
    """Union both providers' bars, taking each ticker only from its designated provider."""
    wide_bars_df = parse_wide_bars(wide_replies_df).filter(
        f"NOT {is_eod_ticker('ticker')}"
    )
    return wide_bars_df.unionByName(
        parse_eod_bars(eod_replies_df.filter(is_eod_ticker("ticker")))
    ).drop("reply_id")


def parse_listings(documents_df: DataFrame) -> DataFrame:
    """Return one row per listed company, using each document's 'fields' as the header for its 'data' rows.

    Documents that are malformed or missing either key produce no rows. Missing fields are null.
    """
    fields_expr = (
        f"{parse_json_strict('body', 'STRUCT<fields ARRAY<STRING>>')}.fields AS fields"
    )
    with_fields_df = documents_df.selectExpr(
        "payload_id", "body", f"inline(array(struct({fields_expr})))"
    ).filter("fields IS NOT NULL")
    entries_df = with_fields_df.selectExpr(
        "payload_id",
        "fields",
        f"posexplode({json_items('body', 'data')}) AS (place, entry)",
    )
    build_cell_expr = (
        "get(cells, CAST(array_position(fields, '{0}') AS INT) - 1) AS {0}".format
    )
    cells_df = entries_df.selectExpr(
        "*", f"{parse_json_strict('entry', 'ARRAY<STRING>')} AS cells"
    ).selectExpr(
        "payload_id",
        "place + 1L AS row_no",
        *map(build_cell_expr, ("cik", "name", "ticker", "exchange")),
    )
    integer_cik_expr = f"CASE WHEN {cell_as('cik', 'double')} % 1 = 0 THEN try_cast(try_cast(cik AS DECIMAL(38)) AS BIGINT) END"
    return cells_df.selectExpr(
        "payload_id",
        "row_no",
        f"{integer_cik_expr} AS cik",
        "name",
        "ticker",
        "exchange",
    )
