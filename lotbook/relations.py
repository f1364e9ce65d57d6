"""Names of the warehouse relations that the jobs maintain, in `layer.name` format."""

RAW_PRICES = "raw.stock_open_close_prices"
RAW_LOTS = "raw.portfolio_positions"
PRICE_ARCHIVE = "archive.stock_open_close_prices"
LOAD_LEDGER = "meta.load_ledger"

EXCLUSIONS = "seed.delisted"

STAGED_PRICES = "staging.stage_prices"
STAGED_LOTS = "staging.stage_positions"

PRICE_FACT = "entity.price_fact"
LOT_VALUES = "entity.position_gain_loss"
LOT_HISTORY = "entity.gain_loss_history"
PRICE_VERSIONS = "entity.price_version_history"

PRICE_CHANGES = "audit.price_fact_changes"
UNREADABLE_REPLIES = "quarantine.eod_replies"

TICKER_BASELINES = "model.ticker_habits"

DAILY_VALUES = "mart.portfolio_daily_value"
STATEMENTS = "mart.month_end_holdings"
BUYING_SKETCHES = "mart.monthly_buying_sketches"
