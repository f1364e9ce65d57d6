"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotbook.sources.frames import create_small_df

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "kept",
    "text_hash",
    "document",
    "label",
    "size",
    "score",
    "_salt",
    "one_stays",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


# Nulls, empty and very long texts, ties, duplicate IDs and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "?!"),
    (None, "nameless words here"),
    (None, None),
    (5, generate_text(5, 30)),
    (5, generate_text(5, 30)),
    (5, generate_text(6, 30)),
    (-(2**63), "Ünïcödé 文字 \0 nul space “quoted” 🙂"),
    (2**63 - 1, "nameless words here"),
    (6, generate_text(7, 250_000)),
    (7, "z" * 20_000),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, with extra columns that collide with internal column names."""
    docs_df = create_small_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def query_duckdb(sql: str, **tables: DataFrame) -> pa.Table:
    """Run a DuckDB query over the given DataFrames and return the result as an Arrow table."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return pa.table(connection.sql(sql))
