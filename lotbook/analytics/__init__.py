"""Reports on holdings, performance, risk, markets and data quality."""
