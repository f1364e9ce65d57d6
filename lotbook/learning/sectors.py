"""Predict a ticker's sector from its daily returns.

Returns within a sector are correlated beyond what the market explains. The model stores each sector's
mean normalised return per day. A ticker is assigned to the sector with the highest partial correlation
score, controlling for the market return.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

from lotbook.conventions import MAX_PLAUSIBLE_RETURN
from lotbook.operators.prices import with_returns
from lotbook.operators.series import collect_ticker_series, explode_series

MIN_RETURNS = 60

# Returns are normalised by the ticker's RMS return and clipped to this bound so that no single day dominates.
MAX_MOVE = 3


def labelled_moves(closes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return `known_sector` and the `date` and `move` (normalised return) series for each ticker with enough returns."""
    return_expr = f"IF(abs(daily_return) <= {MAX_PLAUSIBLE_RETURN}D, daily_return, 0D)"
    rms_expr = f"sqrt(avg(pow({return_expr}, 2)) OVER (PARTITION BY ticker))"
    move_expr = f"least(greatest(coalesce(try_divide({return_expr}, {rms_expr}), 0D), -{MAX_MOVE}), {MAX_MOVE})"
    moves = (
        with_returns(closes)
        .filter("daily_return IS NOT NULL")
        .selectExpr("ticker", "date", f"{move_expr} AS move")
    )
    sectors = profiles.selectExpr("ticker", "nullif(sector, '') AS known_sector")
    return (
        collect_ticker_series(moves)
        .filter(f"size(date) >= {MIN_RETURNS}")
        .join(sectors, "ticker", "left")
    )


def fit_sector_model(training: DataFrame) -> DataFrame:
    """Compute the ticker count, the mean `market` move and the sector's `excess` over it, per sector and date."""
    sector_totals = (
        explode_series(training, "date", "move")
        .groupBy(expr("known_sector AS sector"), "date")
        .agg(expr("count(*) AS tickers"), expr("sum(move) AS total"))
    )
    market_means = sector_totals.groupBy("date").agg(
        expr("sum(total) / sum(tickers) AS market")
    )
    return sector_totals.join(broadcast(market_means), "date").selectExpr(
        "sector", "date", "tickers", "market", "total / tickers - market AS excess"
    )


def predict_sectors(tickers: DataFrame, model: DataFrame) -> DataFrame:
    """Return each ticker's `predicted_sector`, with that sector's normalised likelihood as `confidence`.

    A ticker with no dates in common with the model falls back to the sector with the most observations,
    with confidence 0.
    """
    columns = ("move", "excess", "market")
    product_exprs = [
        expr(f"sum({a} * {b}) AS {a}_{b}")
        for i, a in enumerate(columns)
        for b in columns[i:]
    ]
    joined = explode_series(tickers, "date", "move").join(model, "date")
    product_sums = joined.groupBy("ticker", "sector").agg(
        expr("count(*) AS days"), *product_exprs
    )
    partial_cov = (
        "({0}_{1} - try_divide({0}_market * {1}_market, market_market))".format
    )
    scores = product_sums.selectExpr(
        "ticker",
        "sector",
        f"try_divide({partial_cov('move', 'excess')}, sqrt(abs({partial_cov('move', 'move')} * {partial_cov('excess', 'excess')}))) AS fit",
        "coalesce(days * fit * abs(fit) / 2, 0D) AS evidence",
    )
    best_sectors = (
        scores.selectExpr(
            "*", "exp(evidence - max(evidence) OVER (PARTITION BY ticker)) AS odds"
        )
        .groupBy("ticker")
        .agg(
            expr("min(struct(-evidence, sector)).sector AS best_sector"),
            expr("1 / sum(odds) AS confidence"),
        )
    )
    sector_sizes = model.groupBy("sector").agg(expr("sum(tickers) AS size"))
    largest_sector = sector_sizes.selectExpr("min(struct(-size, sector)).sector")
    return tickers.join(best_sectors, "ticker", "left").select(
        "ticker",
        "known_sector",
        coalesce("best_sector", largest_sector.scalar()).alias("predicted_sector"),
        expr("coalesce(confidence, 0D) AS confidence"),
    )


def accuracy_report(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row comparing accuracy on tickers with a known sector against a majority-class baseline."""
    majority_sector = (
        training.groupBy("known_sector")
        .count()
        .selectExpr("min(struct(-count, known_sector)).known_sector")
    )
    held_out = predictions.filter("known_sector IS NOT NULL").withColumn(
        "guess", majority_sector.scalar()
    )
    return held_out.selectExpr(
        "count(*) AS held_out_tickers",
        "avg(CAST(predicted_sector = known_sector AS INT)) AS accuracy",
        "avg(CAST(guess = known_sector AS INT)) AS commonest_sector_accuracy",
    )
