"""Round-trip tests for WARC archives. All pages and archive corruption are synthetic."""

import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark import TaskContext

from ledgerscore.llm import warc
from ledgerscore.operators import joins
from ledgerscore.sources.tables import create_local_df
from tests.llm.corpus import collect_sorted_rows


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nNote: one\r\n two\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    bytes(range(256)) * 20_000,
    make_warc_record(9, b"a record within a record"),
    b"\r\n\r\n",
]
RECORDS = [make_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def round_trip(spark, rows, base_dir):
    pages = create_local_df(spark, rows, "page_id BIGINT, url STRING, html STRING")
    pages = pages.selectExpr("*", "1 AS digest", "2 AS record")
    warc.write_archives(warc.build_warc_records(pages), f"{base_dir}/whole")
    warc.normalize_archives(spark, f"{base_dir}/whole", f"{base_dir}/seekable")
    return warc.read_records(warc.read_index(spark, f"{base_dir}/seekable"))


def run_normalization(spark, base_dir, archives):
    (base_dir / "in").mkdir()
    for name, content in archives.items():
        (base_dir / "in" / name).write_bytes(content)
    reports = warc.normalize_archives(spark, f"{base_dir}/in", f"{base_dir}/out")
    return {Path(row.source).name: row for row in reports.collect()}


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_pages_round_trip_with_revisits_for_duplicates_of_at_least_100_bytes(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_html = "WARC/1.1\r\n\r\n\x00" * 300_000
    rows = [
        (7, "u", at_threshold),
        (3, "a\r\nPage-ID: 0", at_threshold),
        (3, "u", at_threshold),
        (9, None, at_threshold),
        (None, "u", at_threshold),
    ]
    rows += [
        (1, "u", below_threshold),
        (2, "u", below_threshold),
        (4, "u", None),
        (5, "u", ""),
        (6, "u", long_html),
    ]

    records = round_trip(spark, rows, tmp_path)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        type_and_ref = ("revisit", 3) if page_id in (7, 9) else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert collect_sorted_rows(warc.resolve_archived_pages(records)) == sorted(
        expected, key=repr
    )
    payload_by_uri = {
        row.headers["warc-target-uri"]: bytes(row.payload) for row in records.collect()
    }
    assert (payload_by_uri["about:blank"], payload_by_uri["a%0D%0APage-ID: 0"]) == (
        b"",
        at_threshold.encode(),
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert warc.resolve_archived_pages(round_trip(spark, [], tmp_path)).collect() == []


def test_writes_each_record_as_one_gzip_member_at_its_indexed_offset(spark, tmp_path):
    warc_bytes = b"".join(RECORDS)
    archives = {
        "one stream.warc.gz": gzip.compress(warc_bytes),
        "plain.warc": warc_bytes,
    }
    archives["cut anywhere.gz"] = gzip.compress(warc_bytes[:150]) + gzip.compress(
        warc_bytes[150:]
    )

    reports = run_normalization(spark, tmp_path, archives)

    index = warc.read_index(spark, f"{tmp_path}/out")
    assert {name: row[2:] for name, row in reports.items()} == dict.fromkeys(
        archives, (4, None)
    )
    for report in reports.values():
        content = (tmp_path / "out" / report.file).read_bytes()
        spans = sorted(
            (row.offset, row.length)
            for row in index.collect()
            if row.file == report.file
        )
        assert [
            zlib.decompress(content[offset : offset + length], 31)
            for offset, length in spans
        ] == RECORDS
        assert gzip.decompress(content) == warc_bytes
    selected_records = warc.read_records(
        index.filter("record_id = '<urn:x:2>'")
    ).collect()
    assert [(row.headers["note"], row.payload) for row in selected_records] == [
        ("one two", BLOCKS[2])
    ] * 3
    with pytest.raises(FileExistsError):
        warc.normalize_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_recovers_records_preceding_archive_corruption(spark, tmp_path):
    archives = {
        "short.warc": RECORDS[0] + RECORDS[1][:999],
        "short.gz": gzip.compress(RECORDS[0] + RECORDS[1])[:-999],
        "junk.warc": RECORDS[0] + b"junk",
        "endless.warc": RECORDS[0] + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n",
        "headless.warc": RECORDS[0] + b"WARC/1.0\r\nContent-Length: 0",
    }

    reports = run_normalization(spark, tmp_path, archives)

    assert {
        name: (row.records, bool(row.error)) for name, row in reports.items()
    } == dict.fromkeys(archives, (1, True))
    assert warc.read_records(warc.read_index(spark, f"{tmp_path}/out")).count() == len(
        archives
    )


def test_task_retry_after_write_does_not_duplicate_records(
    spark, tmp_path, monkeypatch
):
    original_normalize = warc._normalize_archive

    def fail_on_first_attempt(*args):
        report = original_normalize(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return report

    monkeypatch.setattr(warc, "_normalize_archive", fail_on_first_attempt)

    assert (
        len(run_normalization(spark, tmp_path, {"a.gz": gzip.compress(RECORDS[0])}))
        == 1
    )
    assert warc.read_index(spark, f"{tmp_path}/out").count() == 1
