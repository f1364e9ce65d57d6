"""Money-weighted returns (XIRR): the annual rate at which a holder's cash flows have zero net present value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MIN_RATE = -0.99
MAX_RATE = 10.0
DAYS_PER_YEAR = 365

# Enough iterations to narrow the rate interval to double precision.
BISECTION_ITERATIONS = 56

# At MIN_RATE, present values grow 100x per year and would overflow over a longer period.
MAX_COMPOUNDING_YEARS = 100


def money_weighted_returns(lot_values: DataFrame) -> DataFrame:
    """Compute each holder's internal rate of return, or null if MIN_RATE and MAX_RATE don't bracket a root.

    Each lot is an outflow of its cost on the buy date and an inflow of its value on the valuation date.
    Cash flows are netted by day first, so each holder's array is bounded by the number of days, not lots.
    """
    valid_lots = lot_values.filter(
        "holder IS NOT NULL AND cost_basis > 0 AND market_value >= 0 AND last_date > buy_date"
    )
    flows_expr = "stack(2, buy_date, -cost_basis, cost_basis, last_date, market_value, NULL) AS (day, amount, cost)"
    daily_flows = (
        valid_lots.selectExpr("holder", flows_expr)
        .groupBy("holder", "day")
        .agg(
            expr("sum(amount) AS amount"),
            expr("count(cost) AS lots"),
            expr("sum(cost) AS invested"),
        )
    )
    holder_flows = daily_flows.groupBy("holder").agg(
        expr("sum(lots) AS lots"),
        expr("sum(invested) AS invested"),
        expr(
            "sort_array(collect_list(struct(day, amount)) FILTER (WHERE amount != 0)) AS flows"
        ),
    )
    bracketed = holder_flows.selectExpr(
        "*",
        f"sign({_present_value(f'{MIN_RATE}D')}) AS low_sign",
        f"low_sign * sign({_present_value(f'{MAX_RATE}D')}) <= 0 AS solved",
    )
    midpoint_expr = f"(low + {MAX_RATE - MIN_RATE}D / pow(2, step))"
    bisection_expr = f"""
        aggregate(sequence(1, {BISECTION_ITERATIONS}), {MIN_RATE}D,
                  (low, step) -> IF({_present_value(midpoint_expr)} * low_sign > 0, {midpoint_expr}, low))"""
    rate_expr = (
        f"CASE WHEN solved THEN least({bisection_expr}, {MAX_RATE}D) END AS rate"
    )
    return bracketed.selectExpr("holder", "lots", "invested", "solved", rate_expr)


def _present_value(rate: str) -> str:
    """Build SQL for the net present value of `flows` at `rate`. The choice of base date does not affect the sign."""
    capped_base_date = f"greatest(flows[0].day, element_at(flows, -1).day - {MAX_COMPOUNDING_YEARS * DAYS_PER_YEAR})"
    base_expr = f"struct(1 + {rate} AS growth, IF({rate} < 0, {capped_base_date}, flows[0].day) AS day)"
    pv_expr = f"flow.amount / pow(base.growth, datediff(flow.day, base.day) / {DAYS_PER_YEAR})"
    return f"transform(array({base_expr}), base -> aggregate(flows, 0D, (total, flow) -> total + {pv_expr}))[0]"
