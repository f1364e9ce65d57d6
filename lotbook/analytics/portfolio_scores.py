"""Score each holder's open portfolio against portfolios of a similar size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lotbook.conventions import TRADING_DAYS_PER_YEAR
from lotbook.functions.market import label_or_unclassified
from lotbook.operators.joins import lookup
from lotbook.operators.numbering import with_row_numbers
from lotbook.sources.scratch import checkpoint

MAX_PEER_GROUPS = 10
MIN_PEER_GROUP_SIZE = 20

# Maps each score column to its metric expression, signed so that higher is better.
CRITERIA = {
    "return_score": "total_return",
    "risk_score": "-volatility",
    "diversification_score": "sqrt(effective_holdings * effective_sectors)",
}


def compute_portfolio_metrics(
    holdings: DataFrame, scenario_losses: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute each holder's value, total return, annualised volatility and effective number of holdings and sectors.

    The effective number is the inverse Herfindahl index: the number of equal weights with the same concentration.
    Volatility is null when no scenario changes the portfolio's value, as its risk is unknown rather than zero.
    """
    sector_totals = (
        lookup(holdings, profiles.select("ticker", "sector"), ["ticker"])
        .groupBy("holder", expr(label_or_unclassified("sector")))
        .agg(
            expr("sum(market_value) AS value"),
            expr("sum(cost_basis) AS cost"),
            expr("sum(market_value * market_value) AS squares"),
        )
    )
    holder_metrics = sector_totals.groupBy("holder").agg(
        expr("sum(value) AS market_value"),
        expr(
            "IF(sum(cost) > 0, try_divide(sum(value), sum(cost)) - 1, NULL) AS total_return"
        ),
        expr("try_divide(pow(sum(value), 2), sum(squares)) AS effective_holdings"),
        expr("try_divide(pow(sum(value), 2), sum(value * value)) AS effective_sectors"),
    )
    variance_expr = "try_divide(aggregate(losses, 0D, (total, loss) -> total + loss * loss), size(losses))"
    annual_stddev_expr = f"nullif(sqrt({TRADING_DAYS_PER_YEAR} * {variance_expr}), 0D)"
    volatilities = scenario_losses.selectExpr(
        "holder", f"{annual_stddev_expr} / market_value AS volatility"
    )
    return holder_metrics.join(volatilities, "holder", "left")


def score_portfolios(metrics: DataFrame) -> DataFrame:
    """Add a size-based `peer_group`, a percentile rank within it for each of CRITERIA, and their mean `score`.

    Peer groups are equal-frequency buckets, numbered from 0 for the smallest portfolios. Ties get equal scores.
    """
    ranked_by_size = with_row_numbers(
        checkpoint(metrics), "place", ["market_value", "holder"]
    )
    num_portfolios = max(ranked_by_size.count(), 1)
    num_groups = min(max(num_portfolios // MIN_PEER_GROUP_SIZE, 1), MAX_PEER_GROUPS)
    peers = ranked_by_size.selectExpr(
        "* EXCEPT (place)",
        f"CAST((place - 1) * {num_groups} DIV {num_portfolios} AS INT) AS peer_group",
    )

    stack_args = ", ".join(
        f"'{name}', round({metric_expr}, 9)" for name, metric_expr in CRITERIA.items()
    )
    unpivoted = peers.selectExpr(
        "holder",
        "peer_group",
        f"stack({len(CRITERIA)}, {stack_args}) AS (criterion, mark)",
    )
    group_keys = ["peer_group", "criterion"]
    ranked = with_row_numbers(
        unpivoted.filter("mark IS NOT NULL"),
        "place",
        ["mark", "holder"],
        within=group_keys,
    )
    mean_ranks = ranked.groupBy(*group_keys, "mark").agg(
        expr("avg(place) AS mean_place")
    )
    rank_stats = lookup(ranked, mean_ranks, [*group_keys, "mark"]).join(
        broadcast(ranked.groupBy(*group_keys).count()), group_keys
    )
    percentile_expr = "100 * (mean_place - 0.5) / count"
    scores = rank_stats.groupBy("holder").agg(
        *(
            expr(
                f"max({percentile_expr}) FILTER (WHERE criterion = '{name}') AS {name}"
            )
            for name in CRITERIA
        ),
        expr(f"avg({percentile_expr}) AS score"),
    )
    return peers.join(scores, "holder")
