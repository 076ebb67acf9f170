"""Write web pages to WARC archives, and read WARC archives in parallel using byte-range splits.

Each record is a separate gzip member. Tasks open files directly through Arrow filesystems,
so archives can be stored on a shared mount, HDFS, S3 or GCS.
"""

import base64
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    least,
    lit,
    lpad,
    sequence,
    sha1,
    struct,
    substring,
    translate,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sluiceway.llm.corpus import let
from sluiceway.llm.tasks import MEGABYTE, store
from sluiceway.operators.joins import skewed_join
from sluiceway.operators.sizes import repartition_for_parallelism
from sluiceway.sources.filesystem import FileSystem, require_path

# Custom header fields, ignored by other WARC readers.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

# The WARC 1.1 profile for revisit records with an unchanged payload.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The two gzip magic bytes, followed by its only compression method (deflate).
_GZIP_MAGIC = b"\x1f\x8b\x08"

# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65535

_READ_BYTES = 8192
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def base32_sha1(payload: Column) -> Column:
    """Return the payload's Base32-encoded SHA-1 digest as used in WARC, without the algorithm prefix."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
            for pos in (1, 11, 21, 31)
        ]
        return translate(
            concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return let(sha1(payload), hex_to_base32)


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _format_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _format_record(page: dict[str, Any], date: str) -> bytes:
    digest = base64.b32encode(page["digest"]).decode()
    original = page["original"]

    def make_record_id(row: dict[str, Any]) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((row['page_id'], row['url'], digest, date))).urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file and rename it on completion, so task retries are idempotent."""
    filesystem, root = _resolve_filesystem(folder)
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    temp_path = f"{root}/.{filename}.{TaskContext.get().taskAttemptId()}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=MEGABYTE
    ) as archive:
        sizes = [
            archive.write(zlib.compress(_format_record(page, date), wbits=31))
            for page in chain([first_page], pages)
        ]
    filesystem.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch(
        {
            "file": [f"{folder}/{filename}"],
            "records": [len(sizes)],
            "bytes": [sum(sizes)],
        }
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new ``folder`` and return the files written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a ``response``, and the others as ``revisit`` records that refer to it and have no payload.

    A null html becomes an empty payload and a null url becomes ``about:blank``. Payloads are never truncated.
    Null ids sort lowest, and rows tied for the largest id are all written as responses. Empty input produces
    an empty folder. Other columns are ignored.
    """
    folder = FileSystem(pages.sparkSession, folder).uri(folder)
    filesystem, root = _resolve_filesystem(folder)
    if filesystem.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(
            f"{folder} exists, and archives are only written into a new folder"
        )
    filesystem.create_dir(root)
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = repartition_for_parallelism(
        pages.select(col("page_id").cast("long"), "url", payload.alias("payload")),
        by="page_id",
    )
    hashed_pages = hashed_pages.withColumns(
        {"digest": unhex(sha1("payload")), "page": array("page_id")}
    )
    dedup_candidates = store(
        hashed_pages.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    original_expr = F.max(struct("page_id", "url")).alias("original")
    originals = dedup_candidates.groupBy("digest").agg(
        original_expr, count("*").alias("n")
    )
    duplicates = skewed_join(
        dedup_candidates, store(originals.where("n > 1")), ["digest"]
    )
    revisits = (
        duplicates.where("NOT page_id <=> original.page_id")
        .select("page", "digest", "original")
        .distinct()
    )
    # Include the page in the join key, as joining on digest alone would skew heavily duplicated payloads into one task.
    records = hashed_pages.join(store(revisits), ["page", "digest"], "left").drop(
        "page"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_partition, folder=folder, date=date)
    return store(
        records.mapInArrow(write_partition, "file string, records long, bytes long")
    )


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line into a dict keyed by lowercase name. Folded lines are joined."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_records(data: bytes) -> list[dict[str, Any]] | None:
    """Parse ``data`` into WARC records, or return None if any record is malformed or truncated."""
    records, pos = [], 0
    while pos < len(data):
        if (
            not _VERSION_LINE.match(data, pos)
            or (header_end := data.find(_BLANK_LINE, pos)) < 0
        ):
            return None
        headers = _parse_fields(data[pos:header_end])
        start = header_end + len(_BLANK_LINE)
        length = headers.get("content-length", "")
        if not re.fullmatch("[0-9]{1,18}", length) or not data.startswith(
            _BLANK_LINE, start + int(length)
        ):
            return None
        payload = data[start : start + int(length)]
        http_headers = {}
        if headers.get("content-type", "").startswith("application/http"):
            raw_http_header, _, payload = payload.partition(_BLANK_LINE)
            http_headers = _parse_fields(raw_http_header)
        record_type = headers.get("warc-type")
        records.append(
            {
                "record_type": record_type,
                "headers": headers,
                "http_headers": http_headers,
                "payload": payload,
            }
        )
        pos = start + int(length) + len(_BLANK_LINE)
    return records


class _ArchiveReader:
    """Finds and decodes the gzip members of a file, starting from any byte offset."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self._file, self._size = file, size

    def _candidates(self, start: int, stop: int) -> Iterator[int]:
        for block_start in range(start, stop, _READ_BYTES):
            self._file.seek(block_start)
            block = self._file.read(
                min(_READ_BYTES, stop - block_start) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                block_start + match.start() for match in re.finditer(_GZIP_MAGIC, block)
            )

    def _member(self, offset: int) -> tuple[list[dict[str, Any]], int] | None:
        """Return the records and end offset of the gzip member at ``offset``, or None on a bad checksum or header."""
        decompressor = zlib.decompressobj(wbits=31)
        data = bytearray()
        self._file.seek(offset)
        while not decompressor.eof:
            block = self._file.read(_READ_BYTES)
            try:
                data += decompressor.decompress(block)
            except zlib.error:
                return None
            if not block or not b"WARC/".startswith(data[:5]):
                return None
        records = _parse_records(bytes(data))
        return (
            None
            if records is None
            else (records, self._file.tell() - len(decompressor.unused_data))
        )

    def _starts_chain(self, offset: int) -> bool:
        """Check that consecutive valid members from ``offset`` reach EOF or span more than a stored deflate block.

        This rules out false boundaries from an archive embedded in a payload.
        """
        pos = offset
        while pos < self._size and pos - offset <= _MAX_STORED_BLOCK_BYTES:
            if not (member := self._member(pos)):
                return False
            _, pos = member
        return True

    def records(self, start: int, stop: int) -> Iterator[dict[str, Any]]:
        """Yield the records that start in a split, stopping exactly where a later split's reader begins."""
        pos = (
            next(filter(self._starts_chain, self._candidates(start, stop)), self._size)
            if start
            else 0
        )
        while pos < self._size and not (pos >= stop and self._starts_chain(pos)):
            if member := self._member(pos):
                records, end = member
            else:
                records = [{"record_type": "damaged"}]
                end = next(
                    filter(self._member, self._candidates(pos + 1, self._size)),
                    self._size,
                )
            yield from (
                record | {"offset": pos, "length": end - pos} for record in records
            )
            pos = end


def _read_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, path = _resolve_filesystem(split["path"])
        with io.BufferedReader(filesystem.open_input_file(path), MEGABYTE) as file:
            for record in _ArchiveReader(file, split["length"]).records(
                split["start"], split["stop"]
            ):
                buffer.append(record | {"file": split["path"]})
                buffered_bytes += len(record.get("payload", b"")) + record["length"]
                if buffered_bytes > 4 * MEGABYTE:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 32 * MEGABYTE
) -> DataFrame:
    """Read the gzipped WARC files at ``path`` (a file, directory or glob) into one row per record.

    Files are divided into splits of ``split_bytes``, with no index required. Each task scans its split for gzip
    magic bytes, validates each candidate by decoding it, and reads the records that start within the split.

    Returns ``file``, the gzip member's ``offset`` and ``length``, ``record_type``, ``headers`` and ``http_headers``
    keyed by lowercase name, and the raw ``payload``. A corrupt byte range yields a row of type ``damaged``,
    and reading resumes after it. The result does not depend on ``split_bytes``.
    """
    require_path(spark, path)
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    splits = files.withColumn(
        "start", explode(sequence(lit(0), col("length") - 1, lit(split_bytes)))
    )
    splits = splits.withColumn("stop", least(col("start") + split_bytes, "length"))
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // split_bytes
    )
    return splits.repartition(num_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )
