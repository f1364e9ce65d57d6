"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). Its output is checkpointed to Parquet and read back as the
next stage's `docs`, so losing an executor recomputes at most part of one stage.

Every stage except the last filters rows and preserves all input columns, regardless of their names. Null text
is treated as empty, and text is never truncated. Ids may be null or duplicated: deduplication prefers non-null
ids and keeps exactly one row on ties. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lotbook.llm.decontamination import drop_contaminated
from lotbook.llm.exact_dedup import drop_exact_duplicates
from lotbook.llm.language import drop_unidentified, fit_language_codes
from lotbook.llm.near_dedup import drop_near_duplicates
from lotbook.llm.queries import read_table, training_sequences
from lotbook.sources.scratch import checkpoint_to_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the `lang` labels and drop documents it cannot classify confidently.

    Documents with no letters are also dropped. A null `lang` only excludes a row from training.
    If no row is labelled, the result is empty.
    """
    return drop_unidentified(docs, fit_language_codes(docs))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per chunk with its position and token ids."""
    return training_sequences(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
