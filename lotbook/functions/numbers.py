"""Numeric expressions. Spark sorts NaN above every number, but this project treats it as missing."""


def nan_as_null(number: str) -> str:
    return f"nanvl({number}, NULL)"


def is_set(number: str) -> str:
    """Check that a number is neither null nor NaN. The null check is separate to allow predicate pushdown."""
    return f"({number} IS NOT NULL AND NOT isnan({number}))"


def sum_or_zero(number: str, where: str | None = None) -> str:
    """Sum over the rows that satisfy `where`, returning 0 if there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({number}){filter_clause}, 0D)"


def percent(part: str, total: str) -> str:
    """Return `part` as a percentage of `total`; null if `total` is 0."""
    return f"try_divide({part}, {total}) * 100"


def has_multiple_values(number: str) -> str:
    """Check whether a group has at least two distinct values. Avoids variance, which rounding can make nonzero."""
    return f"(min({number}) < max({number}))"


def correlation(left: str, right: str) -> str:
    """Compute the Pearson correlation of two non-null columns; null instead of an error if either is constant."""
    ratio = f"try_divide(covar_pop({left}, {right}), stddev_pop({left}) * stddev_pop({right}))"
    return f"CASE WHEN {has_multiple_values(left)} AND {has_multiple_values(right)} THEN {ratio} END"
