"""Tests for WARC writing, reading and capture assembly. All pages and corruption are synthetic."""

import gzip
import random
import zlib
from datetime import UTC, datetime

import pytest

from riskloom.llm.warc import assemble_captures, read_records, write_warc
from riskloom.llm.warc_format import CorruptArchiveError, compress_record, parse_archive
from riskloom.session import setting
from tests.llm.support import (
    to_multiset,
    generate_text,
    create_df_with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_type, record_id, block, *extra_headers):
    content_type = (
        "application/warc-fields" if record_type == "metadata" else "application/http"
    )
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
    ]
    lines += [
        f"Content-Type: {content_type}",
        f"Content-Length: {len(block)}",
        "",
        block,
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, nothing_is_small
):
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0é"
    pages = [
        (page_id, f"http://a.test/{page_id}", "<p>hot</p>") for page_id in range(30)
    ]
    pages += [
        (40, "http://a.test/x y\r\nWARC-Type: x", warc_like_payload),
        (41, None, None),
        (42, "", ""),
    ]
    pages += [
        (43, "http://b.test/", generate_text(1, 300_000)),
        (None, "http://c.test/", "<p>hot</p>"),
    ]
    pages += [(44, "http://d.test/", "twice")] * 2
    fetched_at = datetime(2020, 3, 8, 7, tzinfo=UTC)

    write_warc(
        create_df_with_clashing_columns(spark, pages, PAGES_SCHEMA),
        str(tmp_path),
        fetched_at,
        captures_per_file=7,
    )
    captures = assemble_captures(read_records(spark, str(tmp_path))).collect()

    def get_page_id(capture):
        return capture and capture.metadata and int(capture.metadata["page-id"])

    original_ids = {**dict.fromkeys([*range(29), None], 29), 41: 42}
    actual = [
        (get_page_id(c), bytes(c.payload.content), get_page_id(c.original))
        for c in captures
    ]
    assert to_multiset(actual) == to_multiset(
        (page_id, (html or "").encode(), original_ids.get(page_id))
        for page_id, _, html in pages
    )
    assert all(c.request.http_head == f"GET {c.target_uri} HTTP/1.0" for c in captures)
    assert {(c.date.astimezone(UTC), c.response.status) for c in captures} == {
        (fetched_at, 200)
    }
    archives = [path.read_bytes() for path in tmp_path.glob("part-*")]
    assert (
        sum(gzip.decompress(content).count(b"<p>hot</p>") for content in archives) == 1
    )
    first_member = zlib.decompressobj(31).decompress(archives[0])
    assert [record.field("warc-type") for record in parse_archive(first_member)] == [
        "request"
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")]

    write_warc(
        create_df_with_clashing_columns(spark, pages, PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=3,
    )

    type_counts = to_multiset(read_records(spark, str(tmp_path)).select("record_type"))
    assert (type_counts["response",], type_counts["revisit",]) == (3, 1)


def test_assembles_captures_across_files_regardless_of_link_direction(spark, tmp_path):
    (tmp_path / "one.warc").write_bytes(
        make_warc_record(
            "response",
            "r1",
            "HTTP/1.1 404 Gone\r\n\r\nbody",
            "WARC-Concurrent-To: <q1>",
        )
        + make_warc_record("request", "q2", "GET /2", "WARC-Concurrent-To: <r2>")
        + make_warc_record("metadata", "m2", "lang: de\r\n", "WARC-Concurrent-To: <r1>")
        + make_warc_record(
            "revisit", "r3", "HTTP/1.1 200 OK\r\n\r\n", "WARC-Refers-To: <elsewhere>"
        )
    )
    (tmp_path / "two.warc.gz").write_bytes(
        gzip.compress(
            make_warc_record("request", "q1", "GET /1")
            + make_warc_record(
                "metadata", "m1", "via: a\r\n  b\r\n", "WARC-Concurrent-To: <q1>"
            )
            + make_warc_record("response", "r2", "HTTP/2 200\n\n")
            + make_warc_record(
                "request", "stray", "GET /", "WARC-Concurrent-To: <nowhere>"
            )
        )
    )

    captures = assemble_captures(read_records(spark, str(tmp_path)))

    columns = (
        "capture_id",
        "request.http_head",
        "response.status",
        "metadata",
        "payload.bytes",
    )
    assert sorted(map(tuple, captures.select(*columns).collect())) == [
        ("<r1>", "GET /1", 404, {"lang": "de", "via": "a b"}, 4),
        ("<r2>", "GET /2", 200, None, 0),
        ("<r3>", None, 200, None, None),
    ]


def test_streamed_and_whole_file_reads_return_identical_payloads(spark, tmp_path):
    rng = random.Random(3)
    sizes = [*range(40), 70_000, 300_000]
    blocks = [bytes(rng.choices(b"\r\n\0\xff\xc3W", k=size)) for size in sizes]
    members = [
        compress_record([("WARC-Type", "resource")], block, 1) for block in blocks
    ]
    for file_index in range(3):
        (tmp_path / f"crawl {file_index}.warc.gz").write_bytes(
            b"".join(members[file_index::3])
        )

    streamed_df = read_records(spark, str(tmp_path))
    whole_file_df = read_records(spark, str(tmp_path), skip_damage=True)

    assert to_multiset(streamed_df.select("payload")) == to_multiset(
        (block,) for block in blocks
    )
    assert to_multiset(streamed_df.select("file", "payload")) == to_multiset(
        whole_file_df.select("file", "payload")
    )


def test_streamed_read_does_not_load_entire_file(spark, tmp_path):
    (tmp_path / "large.warc.gz").write_bytes(
        gzip.compress(make_warc_record("request", "q", "GET /")) * 500
    )

    with setting(spark, "spark.sql.sources.binaryFile.maxLength", "1000"):
        assert read_records(spark, str(tmp_path)).count() == 500


def test_streamed_read_fails_on_truncated_archive(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_warc_record("request", "q", "GET /"))[:-20]
    )

    with pytest.raises(Exception, match="cut.warc.gz"):
        read_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        ("3\r\nab\n\r\nA;note=1\r\n0123\r\n0\r\n9\r\n0\r\n\r\n", "ab\n0123\r\n0\r\n9"),
        ("0\r\n\r\n", ""),
        ("<p>put together by the crawler</p>", None),
        ("f" * 40 + "\r\nno chunk", None),
    ],
)
def test_decodes_chunked_bodies_and_leaves_others_unchanged(body, payload):
    block = f"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n{body}"

    (response,) = parse_archive(make_warc_record("response", "r", block))

    assert response.message()[2].decode() == (body if payload is None else payload)


@pytest.mark.parametrize(
    "content",
    [
        b"junk",
        make_warc_record("request", "q", "GET /")[:-7],
        gzip.compress(b"WARC/1.1")[:-9],
    ],
)
def test_parse_archive_raises_on_corrupt_input(content):
    with pytest.raises(CorruptArchiveError):
        list(parse_archive(content))


def test_reports_skipped_corruption_after_valid_records(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("request", "q", "GET /") + b"junk"
    )

    records = read_records(spark, str(tmp_path), skip_damage=True)

    assert [row.record_type for row in records.collect()] == ["request", "damage"]
