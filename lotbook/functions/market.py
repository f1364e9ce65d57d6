"""Expressions that classify tickers and companies."""

from lotbook.conventions import (
    EOD_MARKER,
    MARKET_CAP_FLOORS,
    SMALLEST_CAP_CLASS,
    UNCLASSIFIED,
)
from lotbook.functions.numbers import is_set


def is_eod_ticker(ticker: str) -> str:
    """Check whether the end-of-day provider serves the ticker. The match is case-sensitive."""
    return f"contains({ticker}, '{EOD_MARKER}')"


def provider_of(ticker: str) -> str:
    """Return the ticker's provider, 'eod' or 'wide'; null if the ticker is null."""
    return (
        f"CASE {is_eod_ticker(ticker)} WHEN true THEN 'eod' WHEN false THEN 'wide' END"
    )


def market_cap_class(cap: str) -> str:
    """Map a market capitalisation to its size class; null if it is missing."""
    when_clauses = " ".join(
        f"WHEN {cap} >= {floor}D THEN '{name}'"
        for name, floor in MARKET_CAP_FLOORS.items()
    )
    return f"CASE WHEN NOT {is_set(cap)} THEN NULL {when_clauses} ELSE '{SMALLEST_CAP_CLASS}' END"


def label_or_unclassified(label: str) -> str:
    """Replace a null or empty label with UNCLASSIFIED."""
    return f"coalesce(nullif({label}, ''), '{UNCLASSIFIED}')"
