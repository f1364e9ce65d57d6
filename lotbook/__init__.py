"""Price ingestion, lot valuation and portfolio analytics on Apache Spark.

A *lot* is a single stock purchase, either sold in full or still open. A *bar* is one ticker's daily
open, high, low, close and volume (OHLCV).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
