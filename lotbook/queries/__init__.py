"""Every job and report, exposed as a function of `(spark, data_dir)` over a directory of input tables.

These functions only wire inputs to the library. Those that persist data write to a new warehouse
in the session's shared directory and return what they read back. `sql/` contains equivalent DuckDB
queries, and the tests compare the results of both implementations.
"""
