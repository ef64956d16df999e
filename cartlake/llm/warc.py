"""Write web pages to WARC archives with payload deduplication, and read archives back.

In addition to the standard fields, records carry ``Page-ID`` and revisits ``Refers-To-Page-ID``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartlake.llm import filesets, warc_records
from cartlake.llm.arrays import slice_by_size
from cartlake.llm.columns import record, sanitize_text
from cartlake.llm.tasks import SLICE_BYTES, Batches, map_batches
from cartlake.sources import files
from cartlake.sources.scratch import materialize

# Standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
# Approximate memory overhead per row, excluding the payload.
_ROW_BYTES = 1024
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and its duplicates as revisits. Smaller payloads are always responses.

    Null html becomes an empty payload, and payloads are never truncated. A null url becomes
    ``about:blank``; spaces and control characters in URLs are percent-encoded. Null ids sort
    lowest. Rows with the same id and payload are treated as one capture, whose record is repeated.
    Other columns are ignored, and empty input produces an empty manifest.

    Returns:
        The manifest: ``file``, ``n_records`` and ``n_bytes``.
    """
    folder_uri = filesets.prepare_output_folder(pages.sparkSession, folder)
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Batches) -> Batches:
        members = (
            _encode_page(page, warc_date, compression_level)
            for batch in batches
            for row_slice in slice_by_size(batch["payload"], SLICE_BYTES)
            for page in batch[row_slice].to_pylist()
        )
        for first_member in members:
            yield _write_file(
                folder_uri, chain([first_member], members), max_file_bytes
            )

    marked_pages = _mark_revisits(pages, min_revisit_bytes)
    file_stats = map_batches(
        marked_pages, write_partition, "file string, n_records bigint, n_bytes bigint"
    )
    return filesets.commit_manifest(file_stats, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives listed in the folder's manifest. See ``read_files`` for the output."""
    file_uri = F.concat(F.lit(f"{files.qualify_path(spark, folder)}/"), "file")
    return _read_listed_files(
        filesets.manifest(spark, folder).select(file_uri.alias("file"))
    )


def read_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read and verify ``.warc.gz`` files from any writer, each sequentially in its own task.

    Returns one row per record: ``file``, ``offset``, ``record_type``, ``record_id``, ``url``,
    ``page_id``, ``refers_to``, ``refers_to_record`` and ``payload``. ``payload_digest`` and
    ``payload_bytes`` describe the full payload, even for revisits, which do not store it.
    Missing fields are null. A corrupt record fails the job with ``CorruptArchiveError``.
    """
    files_df = spark.read.format("binaryFile").load(pattern)
    return _read_listed_files(files_df.select(F.col("path").alias("file")))


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to`` for revisits. Payloads are grouped by SHA-256 because SHA-1 can collide.

    Only ids and hashes are aggregated. The join back to the pages includes the page id in its key,
    so heavily duplicated payloads do not cause skew.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    capture_key = record(
        page_id=F.col("page_id").cast("bigint"), content=F.unhex(F.sha2(payload, 256))
    )
    captures = pages.select(
        capture_key.alias("capture"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
    )
    meets_min_size = F.length("payload") >= min_revisit_bytes
    candidates = materialize(captures.where(meets_min_size).select("capture.*"))
    originals = materialize(
        candidates.groupBy("content")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisits = materialize(
        candidates.join(originals, "content")
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .select(F.struct("page_id", "content").alias("capture"), "refers_to")
        .distinct()
    )
    marked_pages = captures.join(revisits, "capture", "left")
    return marked_pages.select("capture.page_id", "url", "payload", "refers_to")


def _encode_page(page: dict, warc_date: str, compression_level: int) -> bytes:
    payload = page["payload"]
    original_id = page["refers_to"]
    payload_digest = warc_records.digest(payload)

    def make_record_id(page_id: int | None) -> str:
        return (
            f"<{uuid5(NAMESPACE_URL, f'{warc_date}/{page_id}/{payload_digest}').urn}>"
        )

    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _INVALID_URL_CHARS.sub(
            lambda match: quote(match[0]), page["url"]
        )
        or _PLACEHOLDER_URL,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_records.encode_headers("HTTP/1.1 200 OK", http_headers)
    if original_id is None:
        return warc_records.encode_gzip_member(
            fields, block + payload, compression_level
        )
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
        "Refers-To-Page-ID": original_id,
    }
    return warc_records.encode_gzip_member(
        fields | revisit_fields, block, compression_level
    )


def _write_file(
    folder: str, members: Iterable[bytes], max_bytes: int
) -> pa.RecordBatch:
    """Write gzip members to a new file until it reaches ``max_bytes``; return its manifest entry."""
    entry = {
        "file": filesets.make_unique_file_name(".warc.gz"),
        "n_records": 0,
        "n_bytes": 0,
    }
    with filesets.create(f"{folder}/{entry['file']}") as sink:
        for member in members:
            entry["n_bytes"] += sink.write(member)
            entry["n_records"] += 1
            if entry["n_bytes"] >= max_bytes:
                break
    return pa.RecordBatch.from_pylist([entry])


def _read_listed_files(files_df: DataFrame) -> DataFrame:
    def read_partition(batches: Batches) -> Batches:
        for file_uri in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            yield from _batch_rows(_read_archive_rows(file_uri))

    return map_batches(
        filesets.repartition_by_file(files_df),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )


def _read_archive_rows(file_uri: str) -> Iterator[dict]:
    with filesets.open_file(file_uri) as stream:
        try:
            for offset, headers, http_headers, payload in warc_records.read_records(
                stream
            ):
                is_revisit = headers.get("warc-type") == "revisit"
                content_length = _parse_int(http_headers.get("content-length"))
                yield {
                    "file": file_uri,
                    "offset": offset,
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                    "page_id": _parse_int(headers.get("page-id")),
                    "refers_to": _parse_int(headers.get("refers-to-page-id")),
                    "refers_to_record": headers.get("warc-refers-to"),
                    "payload_digest": headers.get("warc-payload-digest"),
                    "payload_bytes": content_length if is_revisit else len(payload),
                    "payload": payload,
                }
        except warc_records.CorruptArchiveError as error:
            raise warc_records.CorruptArchiveError(f"{file_uri}, {error}") from error


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?[0-9]+", text) else None


def _batch_rows(rows: Iterable[dict]) -> Batches:
    buffered, n_bytes = [], 0
    for row in rows:
        buffered.append(row)
        n_bytes += len(row["payload"]) + _ROW_BYTES
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffered, _RECORD_SCHEMA)
            buffered, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered, _RECORD_SCHEMA)
