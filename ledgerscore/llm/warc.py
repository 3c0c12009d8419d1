"""Write pages as WARC records, make whole-file gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the start.
Normalization does this once, rewriting each record as a separate gzip member and storing the member offsets in
a sidecar index. Any number of tasks can then read arbitrary records in parallel.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerscore.errors import InputError
from ledgerscore.llm.binary_files import create_file, list_files, open_file
from ledgerscore.llm.frames import annotate_texts, join_lookup
from ledgerscore.sources.filesystem import Storage
from ledgerscore.sources.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "file STRING, offset BIGINT, length BIGINT, record_type STRING, record_id STRING, target_uri STRING"

# Maximum header line length, which prevents reading an entire file when it contains no line breaks.
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 21
_HEADER_END = re.compile(rb"\n\r?\n")


def build_warc_records(
    pages: DataFrame, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 100
) -> DataFrame:
    """Serialize each row of ``pages`` as a WARC record dated ``date``, returned in the ``record`` column.

    The payload is ``html`` in UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: pages with the smallest ``page_id`` become response records, and the rest become revisit records
    with no payload. The ID is stored in the ``Page-ID`` header; a page with a null ID is always a response. A null
    ``url`` is written as ``about:blank``, and line breaks in URLs are percent-encoded. Other columns are ignored.
    """
    records = pages.selectExpr(
        "CAST(page_id AS BIGINT)",
        r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A') AS uri",
        "coalesce(CAST(html AS STRING), '') AS payload",
    ).withColumn("digest", F.sha2("payload", 256))
    digest_groups = records.where(
        F.octet_length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    records = annotate_texts(
        records, digest_groups.where("original < last").drop("last"), ["digest"]
    )

    def build_record_id_expr(id_column: str) -> str:
        hash_expr = f"md5(concat_ws(' ', {id_column}, digest))"
        return f"regexp_replace({hash_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.*)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"

    records = records.withColumn("date", F.lit(date)).selectExpr(
        "*",
        "coalesce(original < page_id, false) AS revisit",
        r"""concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ',
            octet_length(payload), '\r\n\r\n') AS http""",
    )
    headers = {
        "WARC-Type": "IF(revisit, 'revisit', 'response')",
        "WARC-Record-ID": build_record_id_expr("page_id"),
        "WARC-Date": "date",
        "WARC-Target-URI": "uri",
        "WARC-Payload-Digest": "'sha256:' || digest",
        "WARC-Profile": f"IF(revisit, '{REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": f"IF(revisit, {build_record_id_expr('original')}, NULL)",
        "Page-ID": "CAST(page_id AS STRING)",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "CAST(octet_length(http) + IF(revisit, 0, octet_length(payload)) AS STRING)",
    }
    header_exprs = ", ".join(
        f"'{name}: ' || {value}" for name, value in headers.items()
    )
    return records.selectExpr(
        rf"concat_ws('\r\n', 'WARC/1.1', {header_exprs}, '', http || IF(revisit, '', payload)) AS record"
    )


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records to a new folder, as one whole-file gzip archive per task."""
    options = {
        "lineSep": "\r\n\r\n",
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    }
    records.select("record").write.options(**options).text(folder)


def normalize_archives(
    spark: SparkSession, source: str, folder: str, level: int = 1
) -> DataFrame:
    """Rewrite each archive under ``source`` into the new ``folder``, with an index and one gzip member per record.

    Archives may be single-member gzip, multi-member gzip or uncompressed. Each is decompressed once by a single
    task that holds one record in memory at a time; record bytes are preserved. Returns one row per archive:
    ``source``, ``file``, ``records`` and ``error``. If an archive is corrupt, the records before the corruption
    are kept and ``error`` describes the failure.
    """
    storage = Storage(spark, folder)
    if storage.exists(folder):
        raise FileExistsError(folder)
    archives = list_files(spark, source)
    storage.make_folder(folder)
    output_uri = storage.qualify(folder)
    schema = StructType.fromDDL(
        "source STRING, file STRING, records BIGINT, error STRING"
    )
    arrow_schema = to_arrow_schema(schema)

    def normalize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [_normalize_archive(path, output_uri, level)], arrow_schema
            )

    return materialize(archives.mapInArrow(normalize_batches, schema))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalized folder's sidecar indexes, returning the ``INDEX_SCHEMA`` columns and the archive ``path``."""
    index = spark.read.schema(INDEX_SCHEMA).json(
        folder, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    return index.withColumn(
        "path", F.concat(F.lit(f"{Storage(spark, folder).qualify(folder)}/"), "file")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``index`` as ``headers`` (a map with lowercase keys) and ``payload``.

    For HTTP messages, the payload is the message body. Nearby records are fetched in a single range read.
    """
    schema = StructType.fromDDL("headers MAP<STRING, STRING>, payload BINARY")
    arrow_schema = to_arrow_schema(schema)

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for batch in batches for entry in zip(*batch.to_pydict().values())
        )
        for (path, _), chunk_entries in groupby(
            entries, lambda entry: (entry[0], entry[1] // _READ_BYTES)
        ):
            spans = [(offset, offset + length) for _, offset, length in chunk_entries]
            range_start, range_end = min(spans)[0], max(spans)[1]
            with open_file(path) as file:
                data = file.read_at(range_end - range_start, range_start)
            records = [
                _split_record(
                    zlib.decompress(data[start - range_start : end - range_start], 31)
                )
                for start, end in spans
            ]
            yield pa.record_batch(list(zip(*records)), schema=arrow_schema)

    return index.select("path", "offset", "length").mapInArrow(read_batches, schema)


def resolve_archived_pages(records: DataFrame) -> DataFrame:
    """Summarize the response and revisit ``records``, resolving each revisit to its original response.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type`` and ``refers_to`` (the
    original response's page ID). The size and digest are computed from the stored payload. A revisit with no
    matching response has a null size, digest and ``refers_to``.
    """
    metadata = records.selectExpr(
        "CAST(headers['page-id'] AS BIGINT) AS page_id",
        "CAST(length(payload) AS BIGINT) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "coalesce(headers['warc-refers-to'], headers['warc-record-id']) AS response_id",
    )
    metadata = materialize(metadata)
    responses = metadata.where("record_type = 'response'")
    originals = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = metadata.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    referenced_responses = originals.join(
        revisits.select("response_id").distinct(), "response_id", "left_semi"
    ).distinct()
    resolved_revisits = join_lookup(
        revisits, referenced_responses, ["response_id"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def _normalize_archive(path: str, folder: str, level: int) -> dict:
    stem = (
        path.rpartition("/")[2]
        .removesuffix(".gz")
        .removesuffix(".warc")
        .removesuffix(".txt")
    )
    filename = f"{stem}-{hashlib.sha256(path.encode()).hexdigest()[:16]}.warc.gz"
    report = {"source": path, "file": filename, "records": 0, "error": None}
    offset = 0
    # Close the index last so it never references an archive that does not exist.
    with open_file(path) as file, create_file(
        f"{folder}/{filename}{INDEX_SUFFIX}"
    ) as index:
        with create_file(f"{folder}/{filename}") as archive:
            try:
                for headers, record in _iter_records(file):
                    member = gzip.compress(record, level, mtime=0)
                    entry = {"file": filename, "offset": offset, "length": len(member)}
                    entry |= {
                        "record_type": headers.get("warc-type"),
                        "record_id": headers.get("warc-record-id"),
                    }
                    index.write(
                        json.dumps(
                            entry | {"target_uri": headers.get("warc-target-uri")}
                        ).encode()
                        + b"\n"
                    )
                    offset += archive.write(member)
                    report["records"] += 1
            except (EOFError, InputError, gzip.BadGzipFile, zlib.error) as exc:
                report["error"] = str(exc)
    return report


def _iter_records(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and raw bytes. Content-Length delimits records, so payloads may contain any bytes."""
    stream: BinaryIO = io.BufferedReader(file, _READ_BYTES)
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise InputError("a record does not start with a WARC version")
        header_lines = [line]
        while header_lines[-1].strip(b"\r\n"):
            header_lines.append(stream.readline(_MAX_LINE_BYTES))
        if not header_lines[-1]:
            raise InputError("the archive ends within the head of a record")
        header_bytes = b"".join(header_lines)
        headers = _parse_headers(header_bytes)
        content_length = headers.get("content-length", "")
        if not (
            content_length.isascii()
            and content_length.isdigit()
            and len(content_length) < 20
        ):
            raise InputError("a record has no valid Content-Length")
        chunks = [header_bytes]
        remaining_bytes = int(content_length)
        while remaining_bytes:
            chunks.append(stream.read(min(remaining_bytes, _READ_BYTES)))
            if not chunks[-1]:
                raise InputError("the archive ends within a record")
            remaining_bytes -= len(chunks[-1])
        yield headers, b"".join([*chunks, b"\r\n\r\n"])


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    unfolded = (
        header_bytes.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip() for name, colon, value in fields if colon}


def _split_record(record: bytes) -> tuple[dict[str, str], bytes]:
    start = _HEADER_END.search(record).end()
    headers = _parse_headers(record[:start])
    end = len(record) - 4
    if headers.get("content-type", "").startswith("application/http"):
        http_header_end = _HEADER_END.search(record, start, end)
        start = http_header_end.end() if http_header_end else end
    return headers, record[start:end]
