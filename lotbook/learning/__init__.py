"""Models fitted to daily returns. Spark scans the data; only aggregates are processed on the driver."""
