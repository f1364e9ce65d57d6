"""Market conventions shared by all jobs."""

# Default index fund that lots are benchmarked against; jobs can override it.
BENCHMARK = "CSPX.AS"

# Tickers containing this substring are served by the end-of-day provider and have their own holiday calendar.
EOD_MARKER = ".AS"

# Inclusive lower bounds of the market-cap classes in dollars; anything smaller is micro.
MARKET_CAP_FLOORS = {"mega": 200e9, "large": 10e9, "mid": 2e9, "small": 250e6}
SMALLEST_CAP_CLASS = "micro"

# Fallback label for a lot whose sector, industry or class is unknown.
UNCLASSIFIED = "Unclassified"

TRADING_DAYS_PER_YEAR = 252

# Daily returns beyond this threshold are treated as splits or provider errors and excluded from risk statistics.
MAX_PLAUSIBLE_RETURN = 0.4
