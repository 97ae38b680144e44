"""Test round-tripping pages through seekable WARC bundles. All pages and URLs are synthetic."""

import hashlib
import io
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from stallbook.llm import equivalent_sql, jobs
from stallbook.llm.seekable import SeekableReader, SeekableWriter
from stallbook.llm.warc import fetch_records, read_archive, read_index, write_archive
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import make_documents_df, prose

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)
LARGE, SMALL = "é" * 50, "é" * 49 + "x"
RECORD_LOOKALIKE = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_smallest_id(
    spark, tmp_path, no_broadcasts
):
    pages = [
        (7, "http://a.test/é \r\nWARC-Type: forged", LARGE, 3),
        (3, None, LARGE, None),
        (3, None, LARGE, None),
        (9, "http://a.test/", LARGE, 3),
        (9, "http://a.test/", LARGE, 3),
        (9, "http://a.test/other", RECORD_LOOKALIKE * 100_000, None),
        (None, "http://a.test/", LARGE, None),
        (4, "http://b.test/", SMALL, None),
        (5, "http://b.test/", SMALL, None),
        (1, "", None, None),
        (2, "http://c.test/", "", None),
    ]
    archive_dir = str(tmp_path / "an archive")
    write_archive(
        make_documents_df(spark, [page[:3] for page in pages], SCHEMA),
        archive_dir,
        CAPTURED_AT,
    )
    columns = [
        "page_id",
        "payload_digest",
        "payload_bytes",
        "refers_to",
        "record_type",
        "payload",
    ]
    expected = []
    for page_id, _, html, refers_to in pages:
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if refers_to else ("response", payload)
        expected.append(
            (
                page_id,
                hashlib.sha256(payload).hexdigest(),
                len(payload),
                refers_to,
                *type_and_payload,
            )
        )
    assert sorted(
        collect_sorted_rows(read_archive(spark, archive_dir).select(*columns)), key=repr
    ) == sorted(expected, key=repr)


def test_index_locates_each_record_and_bundles_are_zstandard_compatible(
    spark, tmp_path
):
    rng = random.Random(1)
    pages = [
        (page_id, f"http://a.test/{page_id}", prose(rng, 60)) for page_id in range(120)
    ]
    write_archive(
        make_documents_df(spark, pages, SCHEMA),
        str(tmp_path),
        CAPTURED_AT,
        frame_bytes=3000,
        bundle_bytes=5000,
    )
    index_df = read_index(spark, str(tmp_path))
    entries = index_df.collect()
    assert len({entry.bundle for entry in entries}) > 3
    assert (
        max(entry.frame for entry in entries) > 1
        and max(entry.frame_offset for entry in entries) > 0
    )
    for entry in entries:
        frame = SeekableReader(
            pa.BufferReader((tmp_path / entry.bundle).read_bytes())
        ).frame(entry.frame)
        record = frame[entry.frame_offset :][: entry.record_bytes].decode()
        assert record.startswith("WARC/1.1\r\n") and record.endswith(
            pages[entry.page_id][2] + "\r\n\r\n"
        )
        assert (
            f"WARC-Record-ID: {entry.record_id}\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n"
            in record
        )

    bundles = io.BytesIO(
        b"".join(path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(bundles, read_across_frames=True)
        .read()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(pages)
    fetched_df = fetch_records(index_df.where("page_id % 7 = 0"), str(tmp_path))
    assert (
        collect_sorted_rows(
            fetched_df.selectExpr("page_id", "target_uri", "string(payload)")
        )
        == pages[::7]
    )


def test_corruption_is_detected_and_other_frames_remain_readable():
    writer = SeekableWriter(frame_bytes=1, level=1)
    assert [writer.add(record) for record in (b"first record", b"second record")] == [
        (0, 0),
        (1, 0),
    ]
    # Deliberately corrupt the first frame.
    content = writer.finish().replace(b"first", b"fir5t")
    assert SeekableReader(pa.BufferReader(content)).frame(1) == b"second record"
    with pytest.raises(ValueError, match="corrupt"):
        SeekableReader(pa.BufferReader(content)).frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    write_archive(make_documents_df(spark, [], SCHEMA), str(tmp_path), CAPTURED_AT)
    assert read_archive(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_archive(make_documents_df(spark, [], SCHEMA), str(tmp_path), CAPTURED_AT)


def test_job_matches_equivalent_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.archived_pages(spark, sample_dir),
        equivalent_sql.ARCHIVED_PAGES,
        sample_dir,
    )
