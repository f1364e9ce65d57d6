"""Tests for license scanning: brute-force checks of the suffix automaton and detection of edited notices."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lotbook.llm import queries
from lotbook.llm.license_notices import KEY_PHRASES, NOTICES
from lotbook.llm.licenses import SuffixAutomaton, scan_licenses
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    sort_rows,
    generate_text,
)
from tests.samples import rows

WORD_IDS_STRATEGY = st.lists(st.integers(0, 2), min_size=1, max_size=12)
LONGEST_NOTICE_BY_LABEL = {
    label: text for label, text in sorted(NOTICES, key=lambda notice: len(notice[1]))
}


@settings(deadline=None, database=None)
@given(st.lists(WORD_IDS_STRATEGY, min_size=1, max_size=4), WORD_IDS_STRATEGY)
def test_matching_statistics_and_occurrences_match_brute_force(templates, text):
    automaton = SuffixAutomaton(templates)
    for position, state, length in automaton.matching_statistics(enumerate(text)):
        expected = {
            (template_id, end): size
            for template_id, template in enumerate(templates)
            for end in range(len(template))
            for size in range(1, min(position, end) + 2)
            if text[position + 1 - size : position + 1]
            == template[end + 1 - size : end + 1]
        }
        assert length == max(expected.values(), default=0)
        assert automaton.occurrences(state, length, 1) == expected


def compute_reference_key_phrase_stats(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(label, phrase.split()) for label, phrase in KEY_PHRASES]
    matches = [
        (start, label)
        for label, phrase in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    positions = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_key_phrases_match_brute_force(spark, corpus_dir, tmp_path):
    edge_case_texts = [
        "cc",
        "by CC_BY cc cc-by",
        "all rights",
        "reserved",
        "écc by, All\nRIGHTS (reserved)",
        LONGEST_NOTICE_BY_LABEL["lgpl"],
    ]
    corpus_rows = rows(
        queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    docs = [
        *corpus_rows,
        *EDGE_CASE_ROWS,
        *enumerate(edge_case_texts),
        (8, f"{generate_text(1, 300_000)} cc by"),
    ]
    create_documents_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    actual = rows(queries.document_licenses(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == sort_rows(
        compute_reference_key_phrase_stats(*row) for row in docs
    )
    assert all(
        set(phrase_labels.split(",")) - {""} <= set(labels.split(","))
        for *_, phrase_labels, labels, _ in actual
    )
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} < {
        labels for *_, labels, _ in actual
    }


def test_detects_edited_notices_and_distinguishes_related_licenses(spark):
    mit_words = LONGEST_NOTICE_BY_LABEL["mit"].split()
    texts = [
        f"{generate_text(0, 10)} {replace_words(LONGEST_NOTICE_BY_LABEL['bsd'], [10, 25])} {generate_text(1, 10)}",
        " ".join([*mit_words[:30], generate_text(2, 5), *mit_words[30:]]),
        " ".join([*mit_words[:30], generate_text(2, 50), *mit_words[30:]]),
        " ".join([*mit_words[30:], *mit_words[:30]]),
        f"{LONGEST_NOTICE_BY_LABEL['lgpl']}. {LONGEST_NOTICE_BY_LABEL['gpl']}",
        "released under the MIT umbrella",
    ]
    spans = [
        row.spans
        for row in sorted(
            scan_licenses(create_documents_df(spark, enumerate(texts))).collect()
        )
    ]
    assert [[span.label for span in doc_spans] for doc_spans in spans] == [
        ["bsd"],
        ["mit"],
        [],
        [],
        ["lgpl", "gpl"],
        [],
    ]
    assert spans[0][0][1:] == (10, 48, 37 / 39) and spans[1][0].coverage == 1


def test_handles_single_word_templates_and_empty_input(spark):
    custom_templates = {"notices": [("mine", "copyleft")], "phrases": [("mark", "©")]}
    (actual,) = scan_licenses(
        create_documents_df(spark, [(1, "a Copyleft © b")]), **custom_templates
    ).collect()
    assert (actual.phrases, actual.spans) == ([("mark", 2)], [("mine", 1, 1, 1)])
    assert rows(scan_licenses(create_documents_df(spark, []))) == []
