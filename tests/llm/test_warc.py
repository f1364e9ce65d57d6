"""Test the WARC on-disk format, chunked round trips and handling of corrupt files."""

import base64
import gzip
import hashlib
import random

import pytest

from lotbook.llm import queries, sql
from lotbook.llm.warc import (
    build_page_chunks,
    read_chunks,
    summarize_records,
    write_archives,
)
from lotbook.sources.frames import create_small_df
from tests.compare import assert_same_rows
from tests.llm.samples import query_duckdb
from tests.samples import NOW, rows

# Synthetic test data, including the header injection and the WARC record embedded in a payload.
PAGES = [
    (1, "http://a.example/", "<p>é</p>"),
    (2, "http://b.example/\r\nWARC-Type: forged", "<p>é</p>"),
    (3, None, None),
    (4, "http://c.example/", ""),
    (4, "http://c.example/", ""),
    (None, "http://d.example/", "<p>é</p>"),
    (-5, "http://e.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (6, "http://f.example/", "0123456789" * 250_000),
]


def make_pages_df(spark, pages):
    df = create_small_df(
        spark, pages, "page_id long, url string, html string"
    ).repartition(2)
    return df.selectExpr("*", "1 AS size", "2 AS digest", "3 AS data")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_archived_pages_matches_reference_sql(spark, corpus_dir):
    expected = query_duckdb(
        sql.ARCHIVED_PAGES, pages=queries.read_table(spark, corpus_dir, "pages")
    )
    assert_same_rows(queries.archived_pages(spark, corpus_dir).toArrow(), expected)


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_match_reference_sql(
    spark, tmp_path, without_broadcasts, pages
):
    pages_df = make_pages_df(spark, pages)
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual_df = queries.archived_pages(
        spark, str(tmp_path), str(tmp_path / "a b%20[c]")
    )
    assert_same_rows(
        actual_df.toArrow(), query_duckdb(sql.ARCHIVED_PAGES, pages=pages_df)
    )


def test_record_layout_follows_warc_spec(spark, tmp_path):
    (index_row,) = write_archives(
        build_page_chunks(make_pages_df(spark, PAGES[:1]), NOW), str(tmp_path / "out")
    ).collect()
    header, block = gzip.decompress(
        (tmp_path / "out" / index_row.archive).read_bytes()
    ).split(b"\r\n\r\n", 1)
    version, *fields = header.decode().split("\r\n")
    assert version == "WARC/1.1" and block.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode())
    assert {
        "WARC-Type: response",
        "WARC-Date: 2024-06-29T01:00:00Z",
        f"Content-Length: {len(block) - 4}",
    } < set(fields)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    write_archives(
        build_page_chunks(make_pages_df(spark, pages), NOW, min_revisit_bytes=3),
        str(tmp_path / "out"),
    )
    records_df = summarize_records(read_chunks(spark, str(tmp_path / "out")))
    assert rows(records_df, "payload_bytes", "record_type") == [
        *[(2, "response")] * 2,
        (3, "response"),
        (3, "revisit"),
    ]


def test_external_archive_round_trips_in_chunks(spark, tmp_path):
    # Synthetic record with lowercase and folded header fields, a binary payload and an incorrect digest.
    payload = random.Random(0).randbytes(2500)
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: a\r\n b\r\nwarc-payload-digest: sha1:{sha1_base32(b'')}\r\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(
        f"{header}content-length: 2500\r\n\r\n".encode() + payload + b"\r\n\r\n"
    )
    write_archives(
        read_chunks(spark, str(tmp_path / "in"), chunk_bytes=700),
        str(tmp_path / "copy"),
    )
    chunks_df = read_chunks(spark, str(tmp_path / "copy"), chunk_bytes=1000)
    assert rows(chunks_df, "chunk_no", "is_last", "data", "digest_so_far") == [
        (
            n,
            n == 2,
            payload[1000 * n : 1000 * (n + 1)],
            sha1_base32(payload[: 1000 * (n + 1)]),
        )
        for n in range(3)
    ]
    assert chunks_df.first().headers["Note"] == "a b"
    assert rows(
        summarize_records(chunks_df), "record_type", "payload_bytes", "is_intact"
    ) == [("resource", 2500, False)]


def test_rejects_truncated_archives_missing_chunks_and_nonempty_output_dirs(
    spark, tmp_path
):
    # Synthetic truncated record.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="cut.warc: record None is cut short"):
        read_chunks(spark, str(tmp_path)).collect()
    chunks_df = build_page_chunks(make_pages_df(spark, PAGES[:1]), NOW, chunk_bytes=2)
    with pytest.raises(Exception, match="out of order"):
        write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path / "out"))
    assert not list((tmp_path / "out").glob("*.warc.gz"))
    with pytest.raises(FileExistsError):
        write_archives(chunks_df, str(tmp_path))
