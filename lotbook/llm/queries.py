"""Corpus queries that take (spark, data_dir) and read the `documents`, `benchmark` and `pages` tables."""

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from lotbook.llm import warc
from lotbook.llm.decontamination import measure_contamination
from lotbook.llm.exact_dedup import find_exact_duplicates
from lotbook.llm.language import fit_language_codes, identify_languages
from lotbook.llm.language_model import score_documents
from lotbook.llm.licenses import scan_licenses
from lotbook.llm.near_dedup import find_near_duplicates
from lotbook.llm.packing import pack_documents
from lotbook.llm.token_files import read_token_files, write_token_files
from lotbook.sources.scratch import new_scratch_path
from lotbook.sources.storage import literal_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    ).drop("text_hash")


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives in `folder`, read them back, and summarize each page's record."""
    folder = folder or new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.build_page_chunks(
            read_table(spark, data_dir, "pages"), dt.datetime.now(dt.UTC)
        ),
        folder,
    )
    return warc.summarize_records(warc.read_chunks(spark, folder)).selectExpr(
        f"{warc.page_id_sql('record_id')} AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        f"{warc.page_id_sql('refers_to')} AS refers_to",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_codes(docs.filter(f"NOT {_holdout_condition(3)}"))
    predictions = identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id",
        f"{_holdout_condition(3)} AS held_out",
        "lang_pred",
        "score",
        "ambiguous",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's key phrase matches (the baseline), license labels and highest notice coverage."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrases.label, spans.label)), ',') AS labels",
        "coalesce(array_max(spans.coverage), 0) AS score",
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to `folder`, read them back, and return each document's offset, token count and checksum."""
    folder = folder or new_scratch_path(spark, "tokens")
    tokenizer_path = _tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, tokenizer_path, end_id=2
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, marking the smallest id in each class as kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a passage from the benchmark."""
    return measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's log10 probability under a trigram model, holding out one fifth from training."""
    scores = score_documents(
        read_table(spark, data_dir, "documents"), _holdout_condition(5)
    )
    return scores.withColumnRenamed("unigram_score", "base_score")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece within training sequences of up to 2,048 tokens."""
    pieces = training_sequences(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pieces.drop("token_ids")


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with byte-level BPE, pack them, and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        docs, _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), end_id=1
    )
    leading_cols = ("doc_id", "start", "length")
    return pieces.selectExpr(
        *leading_cols,
        "crc32(token_ids) AS ids_crc32",
        f"* EXCEPT ({', '.join(leading_cols)})",
    )


def _holdout_condition(num_folds: int) -> str:
    """Return a SQL predicate selecting one of `num_folds` folds by hashed doc_id. Null ids are never held out."""
    return f"(crc32(CAST(doc_id AS STRING)) % {num_folds} <=> 1)"


def _tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
