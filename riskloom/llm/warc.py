"""Web archives: writing pages to WARC files, reading records, and assembling captures.

A crawler stores each fetch as several records (request, response or revisit, metadata), which
reference each other through ``WARC-Concurrent-To`` and may be in different files. Joining on these
record ids reassembles them into one nested row per capture.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline_outer,
    isnotnull,
    length,
    lit,
    map_from_entries,
    min_by,
    sha1,
    struct,
    try_to_timestamp,
    unhex,
    when,
)

from riskloom.llm.corpus import text_or_empty
from riskloom.llm.warc_format import (
    CorruptArchiveError,
    WarcRecord,
    escape_uri,
    serialize_fields,
    compress_record,
    parse_archive,
    parse_fields,
    parse_stream,
)
from riskloom.llm.workers import Columns, map_batches, map_texts
from riskloom.operators.hot_keys import join_materialized
from riskloom.scratch import materialize

CAPTURES_PER_FILE = 2_000
GZIP_LEVEL = 1

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS_SCHEMA = """file string, record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, http_head string, status int, payload binary,
    payload_bytes bigint, payload_digest string,
    fields array<struct<name: string, value: string>>"""
_BYTES_PER_BATCH = 1 << 23


def write_warc(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    captures_per_file: int = CAPTURES_PER_FILE,
) -> None:
    """Append ``pages`` (``page_id``, ``url``, ``html``) to ``output_dir`` as gzipped WARC files.

    Each row becomes a capture: a request, a response and a metadata record with the ``page-id``.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id stores
    the payload, and the others get a revisit record referencing it. Spark's output committer names
    and publishes the files, so task retries do not create duplicates.

    Null html is written as an empty payload and a null URL as ``about:blank``. A null id ranks
    lowest and omits the ``page-id`` field; ties on id are broken by URL. Duplicate rows produce
    duplicate captures. Other columns are ignored. Empty input writes no records.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        struct("page_id", coalesce("url", lit("about:blank")).alias("url")).alias(
            "page"
        ),
        unhex(sha1(payload)).alias("digest"),
        payload.alias("text"),
    )
    originals = materialize(
        hashed_pages.filter(length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = coalesce(col("original") != col("page"), lit(False))
    captures = join_materialized(
        hashed_pages, originals, ["digest"], ["page"], "left"
    ).select(
        "page", "digest", "text", when(is_revisit, col("original")).alias("original")
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    serialized = map_texts(
        captures, partial(_serialize_captures, date), "content binary"
    )
    # The text writer passes bytes through unchanged; lineSep restores each capture's trailing zero.
    writer = serialized.select(col("content").cast("string")).write.mode("append")
    writer.option("maxRecordsPerFile", captures_per_file).text(
        output_dir, "none", lineSep="\0"
    )


def read_records(
    spark: SparkSession, path: str, payloads: bool = True, skip_damage: bool = False
) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one row per record.

    ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) are computed from the bytes read, even
    when ``payloads`` is false and the payload is omitted. Chunked HTTP bodies are decoded first.
    Request and metadata records have no digest.

    ``*.gz`` files, the usual crawler output, are streamed and can be any size. Other files are
    loaded fully into memory, a few per task. A corrupt file fails the job. With ``skip_damage``,
    all files are loaded into memory, and a corrupt file yields the records before the corruption
    followed by a row of type ``damage``.
    """
    file_path = col("_metadata.file_path")
    is_streamed = file_path.endswith(".gz") & lit(not skip_damage)
    binary_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).filter(
        ~is_streamed
    )
    # Spark decompresses a gzip file sequentially in a single task. Restore each row's separator.
    lines = spark.read.text(path, lineSep="\r", recursiveFileLookup=True).filter(
        is_streamed
    )
    chunks = lines.select(
        file_path, concat(lit("\r"), "value").cast("binary").alias("content")
    )
    return map_batches(
        chunks, partial(_parse_streams, payloads), _RECORDS_SCHEMA
    ).union(
        map_batches(
            binary_files.select(file_path, "content"),
            partial(_parse_files, payloads, skip_damage),
            _RECORDS_SCHEMA,
        )
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, joined with its ``request`` and ``metadata``.

    References are followed in both directions, and metadata may also link to the response through
    the request. If there are several requests, the earliest is used. ``metadata`` merges the fields
    of all metadata records, keeping the maximum value per field. For a revisit, ``original`` is the
    referenced capture, which also supplies ``payload``. Missing values are null. Duplicate
    responses produce duplicate rows, and records not linked to a response are dropped.
    """
    materialized_records = materialize(records)
    capture_records = materialized_records.filter(
        "record_type IN ('response', 'revisit')"
    )
    payload = expr(
        "struct(payload AS content, payload_bytes AS bytes, payload_digest AS digest)"
    )
    captures = materialize(
        capture_records.join(
            _find_related_records(materialized_records), "record_id", "left"
        ).select(
            col("record_id").alias("capture_id"),
            "target_uri",
            try_to_timestamp("date").alias("date"),
            "request",
            struct("record_type", "refers_to", "file", "status", "http_head").alias(
                "response"
            ),
            "metadata",
            when(col("record_type") == "response", payload).alias("payload"),
        )
    )
    responses = captures.filter("response.record_type = 'response'")
    revisits = captures.filter("response.record_type = 'revisit'").selectExpr(
        "* EXCEPT (payload)", "response.refers_to AS referred"
    )
    original = struct("capture_id", "target_uri", "date", "metadata")
    originals = materialize(
        responses.selectExpr("capture_id AS referred", "*")
        .join(revisits.select("referred").distinct(), "referred", "left_semi")
        .groupBy("referred")
        .agg(
            min_by(struct("payload", original.alias("original")), "response").alias(
                "found"
            )
        )
        .select("referred", "found.*")
    )
    resolved_revisits = join_materialized(
        revisits, originals, ["referred"], ["capture_id"], "left"
    )
    return responses.unionByName(
        resolved_revisits.drop("referred"), allowMissingColumns=True
    )


def _find_related_records(records: DataFrame) -> DataFrame:
    """Return the ``request`` and ``metadata`` linked to each response or revisit ``record_id``."""
    references = records.select("record_id", explode("concurrent_to").alias("other"))
    edges = references.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (one, record_id)"
    )
    auxiliary_records = records.filter("record_type IN ('request', 'metadata')").select(
        "record_id", "record_type", "date", "http_head", "fields"
    )
    linked_records = materialize(edges.distinct().join(auxiliary_records, "record_id"))
    requests = (
        linked_records.filter("record_type = 'request'")
        .select("one", "record_id")
        .distinct()
    )
    indirect_metadata = linked_records.filter("record_type = 'metadata'").join(
        requests.toDF("anchor", "one"), "one"
    )
    request = when(
        col("record_type") == "request", struct("date", "record_id", "http_head")
    )
    entry = when(isnotnull("name"), struct("name", "value"))
    return (
        linked_records.withColumn("anchor", col("one"))
        .unionByName(indirect_metadata)
        .select("anchor", request.alias("request"), inline_outer("fields"))
        .groupBy("anchor", "name")
        .agg(F.min("request").alias("request"), F.max("value").alias("value"))
        .groupBy(col("anchor").alias("record_id"))
        .agg(
            F.min("request").alias("request"),
            when(count(entry) > 0, map_from_entries(collect_list(entry))).alias(
                "metadata"
            ),
        )
    )


def _serialize_captures(date: str, captures: pa.RecordBatch) -> Columns:
    """Serialize each capture as concatenated gzip members, omitting the final byte.

    That byte is always zero: it is the high byte of the small metadata record's uncompressed size.
    """
    return {
        "content": [
            b"".join(_serialize_capture(date, **row))[:-1]
            for row in captures.to_pylist()
        ]
    }


def _serialize_capture(
    date: str, page: dict, digest: bytes, text: bytes, original: dict | None
) -> Iterator[bytes]:
    uri = escape_uri(page["url"])
    response_id = _record_id("response", page, digest)

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        *extra_fields: tuple,
    ) -> bytes:
        fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
        ]
        fields += [
            ("WARC-Target-URI", uri),
            *extra_fields,
            ("Content-Type", content_type),
        ]
        return compress_record(fields, block, GZIP_LEVEL)

    def build_auxiliary_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        record_id = _record_id(record_type, page, digest)
        return build_record(
            record_type,
            record_id,
            content_type,
            block,
            ("WARC-Concurrent-To", response_id),
        )

    http_headers = [
        ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", len(text)),
    ]
    http_head = b"HTTP/1.1 200 OK\r\n" + serialize_fields(http_headers) + b"\r\n"
    extra_fields = [("WARC-Payload-Digest", f"sha1:{_base32(digest)}")]
    if original:
        extra_fields += [
            ("WARC-Profile", _REVISIT_PROFILE),
            ("WARC-Refers-To", _record_id("response", original, digest)),
            ("WARC-Refers-To-Target-URI", escape_uri(original["url"])),
            ("WARC-Refers-To-Date", date),
        ]
    record_type, block = (
        ("revisit", http_head) if original else ("response", http_head + text)
    )
    request = f"GET {uri.partition('#')[0]} HTTP/1.0\r\n\r\n".encode()
    yield build_auxiliary_record("request", "application/http;msgtype=request", request)
    yield build_record(
        record_type,
        response_id,
        "application/http;msgtype=response",
        block,
        *extra_fields,
    )
    metadata = serialize_fields([("page-id", page["page_id"])])
    yield build_auxiliary_record("metadata", "application/warc-fields", metadata)


def _record_id(record_type: str, page: dict, digest: bytes) -> str:
    """Build a deterministic id so a revisit can reference a record written by another task."""
    name = f"{record_type} {page['page_id']} {digest.hex()} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _parse_streams(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    chunks = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        records = _handle_corrupt_archive(
            path, parse_stream(map(itemgetter(1), file_chunks)), skip_damage=False
        )
        yield from _batch_records(path, records, payloads)


def _parse_files(
    payloads: bool, skip_damage: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for path, content in zip(
            batch["file_path"].to_pylist(), batch["content"], strict=True
        ):
            records = _handle_corrupt_archive(
                path, parse_archive(content.as_py()), skip_damage
            )
            yield from _batch_records(path, records, payloads)


def _batch_records(
    path: str, records: Iterable[WarcRecord], payloads: bool
) -> Iterator[Columns]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(_record_to_row(path, record, payloads))
        batch_bytes += len(record.block) + 1024
        if batch_bytes >= _BYTES_PER_BATCH:
            yield {name: [row[name] for row in rows] for name in rows[0]}
            rows, batch_bytes = [], 0
    if rows:
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _handle_corrupt_archive(
    path: str, records: Iterable[WarcRecord], skip_damage: bool
) -> Iterator[WarcRecord]:
    try:
        yield from records
    except CorruptArchiveError as error:
        if not skip_damage:
            raise CorruptArchiveError(f"{path}: {error}") from error
        yield WarcRecord({"warc-type": ["damage"]}, str(error).encode())


def _record_to_row(path: str, record: WarcRecord, payloads: bool) -> dict[str, object]:
    http_head, status, payload = record.message()
    is_auxiliary = record.field("warc-type") in ("request", "metadata")
    has_fields = record.field("content-type") == "application/warc-fields"
    fields = parse_fields(payload.splitlines()) if has_fields else {}
    return {
        "file": path,
        "record_id": record.field("warc-record-id"),
        "record_type": record.field("warc-type"),
        "target_uri": record.field("warc-target-uri"),
        "date": record.field("warc-date"),
        "concurrent_to": record.fields.get("warc-concurrent-to", []),
        "refers_to": record.field("warc-refers-to"),
        "http_head": http_head.decode(errors="replace") or None,
        "status": status,
        "payload": payload if payloads else None,
        "payload_bytes": len(payload),
        "payload_digest": (
            None if is_auxiliary else _base32(hashlib.sha1(payload).digest())
        ),
        "fields": [
            (name, value) for name, values in fields.items() for value in values
        ],
    }


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
