"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with payloads deduplicated.

An archive is a folder of ``*.warc.zst`` bundles and a Parquet table ``index`` that maps every record id to its
bundle, its frame and its offset in that frame. Spark commits the index after the bundles are complete, and
readers open only the bundles listed in the index.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.batches import Batches, rows_to_batch, rechunk_batches, tuples
from stallbook.llm.frames import (
    ROW_KEY,
    with_hash_join_hint,
    map_batches,
    select_aliased,
    row_key,
    materialize,
)
from stallbook.llm.seekable import SeekableReader, SeekableWriter
from stallbook.llm.shared_files import (
    create_output_folder,
    open_file,
    write_file_atomically,
)
from stallbook.operators.joins import skew_join
from stallbook.session import shuffle_partitions
from stallbook.storage.files import Location
from stallbook.storage.scratch import scratch_scope

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "frame_offset": pa.int64(),
        "record_bytes": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)

# The WARC revisit profile for identical payloads, and the terminator of a header block or record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"

_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_PLACEHOLDER_URL = "about:blank"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 1 << 18,
    bundle_bytes: int = 1 << 26,
    level: int = 3,
) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new folder, one record per row.

    The payload is the UTF-8 encoded html. Among identical payloads of at least ``min_revisit_bytes``, the page with
    the smallest id is a ``response``, and the others are ``revisit`` records that refer to it and have no payload.

    A null html becomes an empty payload and a null url becomes ``about:blank``. A page with a null id is always a
    response. Duplicate rows produce duplicate records. A page larger than ``frame_bytes`` gets its own frame.
    Empty input produces an empty index. Other columns are ignored.
    """
    folder_uri = create_output_folder(pages.sparkSession, folder)
    payloads = select_aliased(
        pages,
        **row_key("page_id", "html"),
        page_id=F.col("page_id").cast("bigint"),
        url="url",
        payload=F.coalesce("html", F.lit("")).cast("binary"),
    )
    write_partition = partial(
        _write_bundles,
        folder=folder_uri,
        date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        new_bundle=partial(SeekableWriter, frame_bytes, level),
        bundle_bytes=bundle_bytes,
    )
    with scratch_scope():
        records = payloads.join(
            with_hash_join_hint(_find_revisits(payloads, min_revisit_bytes)),
            ROW_KEY,
            "left",
        )
        index = map_batches(
            records.select("page_id", "url", "payload", "refers_to"),
            write_partition,
            INDEX_SCHEMA,
        )
        index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record locations, with the columns of ``INDEX_SCHEMA``."""
    return spark.read.parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the bundles, with the columns of ``RECORD_SCHEMA``.

    A revisit record has a null ``payload``, but carries the length and SHA-256 of the payload it refers to.
    """
    bundles = (
        read_index(spark, folder)
        .select("bundle")
        .distinct()
        .repartition(shuffle_partitions(spark))
    )
    return map_batches(
        bundles,
        partial(_scan_bundles, folder=Location(spark, folder).uri),
        RECORD_SCHEMA,
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Look up records by ``record_id``, reading only the frames that contain them. Columns match ``read_archive``."""
    spark = record_ids.sparkSession
    index = read_index(spark, folder).join(
        record_ids.select("record_id").distinct(), "record_id", "left_semi"
    )
    sort_keys = ["bundle", "frame", "frame_offset"]
    index = (
        index.select(*sort_keys)
        .repartition(shuffle_partitions(spark), "bundle")
        .sortWithinPartitions(*sort_keys)
    )
    return map_batches(
        index, partial(_seek_records, folder=Location(spark, folder).uri), RECORD_SCHEMA
    )


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to the lowest page id with the same payload (``refers_to``), shuffling only digests."""
    candidates = payloads.where(
        F.isnotnull("page_id") & (F.length("payload") >= min_bytes)
    )
    digests = materialize(
        candidates.select(*ROW_KEY, F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.min("id").alias("refers_to"), F.max("id").alias("last")
    )
    originals = materialize(originals.where("refers_to < last").drop("last"))
    duplicates = skew_join(digests, originals, ["digest"], by=["id"]).where(
        "id != refers_to"
    )
    return materialize(duplicates.select(*ROW_KEY, "refers_to").distinct())


def _write_bundles(
    batches: Batches, folder: str, date: str, new_bundle: partial, bundle_bytes: int
) -> Batches:
    pages = chain.from_iterable(map(tuples, rechunk_batches(batches, "payload")))
    for seq in count():
        bundle, entries = new_bundle(), []
        for page_id, url, payload, refers_to in pages:
            record_id, record = _format_record(page_id, url, payload, refers_to, date)
            entries.append((record_id, page_id, *bundle.add(record), len(record)))
            if bundle.stored_bytes >= bundle_bytes:
                break
        if not entries:
            return
        # A retried task may see rows in a different order. The content hash prevents overwriting a different bundle.
        content = bundle.finish()
        name = f"{TaskContext.get().partitionId():06d}-{seq:04d}-{hashlib.sha256(content).hexdigest()[:12]}.warc.zst"
        write_file_atomically(f"{folder}/{name}", content)
        yield rows_to_batch(
            (
                (record_id, page_id, name, *location)
                for record_id, page_id, *location in entries
            ),
            INDEX_SCHEMA,
        )


def _scan_bundles(batches: Batches, folder: str) -> Batches:
    for (name,) in chain.from_iterable(map(tuples, batches)):
        with open_file(f"{folder}/{name}") as file:
            bundle = SeekableReader(file)
            for frame_index in range(len(bundle)):
                yield rows_to_batch(
                    _parse_records(bundle.frame(frame_index)), RECORD_SCHEMA
                )


def _seek_records(batches: Batches, folder: str) -> Batches:
    for name, bundle_rows in groupby(
        chain.from_iterable(map(tuples, batches)), itemgetter(0)
    ):
        with open_file(f"{folder}/{name}") as file:
            bundle = SeekableReader(file)
            for frame_index, frame_rows in groupby(bundle_rows, itemgetter(1)):
                frame = bundle.frame(frame_index)
                yield rows_to_batch(
                    (next(_parse_records(frame, offset)) for *_, offset in frame_rows),
                    RECORD_SCHEMA,
                )


def _format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> tuple[str, bytes]:
    digest = hashlib.sha256(payload).hexdigest()
    is_revisit = refers_to is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_head("HTTP/1.1 200 OK", http_headers.items()) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or _PLACEHOLDER_URL, safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        fields["WARC-Record-ID"],
        _format_head("WARC/1.1", fields.items()) + block + _BLANK_LINE,
    )


def _parse_records(frame: bytes, offset: int = 0) -> Iterator[tuple]:
    """Yield a frame's records as ``RECORD_SCHEMA`` rows, starting at ``offset``."""
    while offset < len(frame):
        fields, block_start = _parse_head(frame, offset)
        http_headers, payload_start = _parse_head(frame, block_start)
        block_end = block_start + int(fields["Content-Length"])
        payload = (
            frame[payload_start:block_end]
            if fields["WARC-Type"] == "response"
            else None
        )
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
            )
        page_id, refers_to = (
            int(fields[key]) if key in fields else None
            for key in ("Page-ID", "Refers-To-Page-ID")
        )
        yield (
            fields["WARC-Record-ID"],
            fields["WARC-Type"],
            page_id,
            fields["WARC-Target-URI"],
            payload,
            int(http_headers["Content-Length"]),
            digest,
            refers_to,
            fields.get("WARC-Refers-To"),
        )
        offset = block_end + len(_BLANK_LINE)


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _format_head(first_line: str, fields: Iterable[tuple[str, object]]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_head(data: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = data.index(_BLANK_LINE, offset)
    return dict(
        line.split(": ", 1) for line in data[offset:end].decode().split("\r\n")[1:]
    ), end + len(_BLANK_LINE)
