"""Tests that each pipeline stage drops exactly the documents it is meant to filter out."""

import corpus_pipeline
from lotbook.llm.queries import read_table
from lotbook.sources.frames import create_small_df
from lotbook.sources.scratch import checkpoint_to_parquet
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df
from tests.samples import rows


def test_each_stage_drops_expected_documents(spark, corpus_dir):
    source_df = read_table(spark, corpus_dir, "documents")
    words = " ".join(
        text
        for (text,) in rows(source_df.filter("lang = 'en' AND n_chars > 3000"), "text")
    ).split()[::-7]
    # Build new test texts by reordering words from the corpus.
    first, second, third = (
        " ".join(words[start : start + 400]) for start in (0, 400, 800)
    )
    benchmark_text = read_table(spark, corpus_dir, "benchmark").first().text
    injected_docs = {
        -1: None,
        -2: "1234",
        -3: first,
        -4: first,
        -5: f"{second} the",
        -6: second,
        -7: f"{third} {benchmark_text}",
    }
    docs_df = source_df.union(
        create_small_df(
            spark,
            [(*row, None, None, None) for row in injected_docs.items()],
            source_df.schema,
        )
    )
    remaining_ids = set(injected_docs)
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == source_df.dtypes
        dropped_by_stage[name] = remaining_ids - {
            doc_id for (doc_id,) in rows(docs_df, "doc_id")
        }
        remaining_ids -= dropped_by_stage[name]
    assert dropped_by_stage == {
        "language_id": {-1, -2},
        "exact_dedup": {-4},
        "near_dedup": {-5},
        "decontamination": {-7},
    }
    assert docs_df.count() > 0.75 * source_df.count()
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert rows(packed_df.select("doc_id").distinct()) == rows(docs_df, "doc_id")


def test_all_stages_handle_edge_cases_and_conflicting_columns(spark, corpus_dir):
    source_df = docs_df = create_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "IF(doc_id = 5, 'one', NULL) AS lang"
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, corpus_dir))
    assert rows(docs_df.filter("start = 0"), "doc_id") == list(
        zip([-(2**63), 5, 5, 6, 7, 2**63 - 1])
    )


def test_per_document_stages_do_not_join_or_shuffle(spark, corpus_dir, capsys):
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.decontaminate):
        stage(spark, read_table(spark, corpus_dir, "documents"), corpus_dir).explain()
        plan = capsys.readouterr().out
        assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_rows(spark, corpus_dir, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
