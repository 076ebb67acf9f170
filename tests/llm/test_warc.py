"""Tests for WARC round trips and arbitrary input splits. Pages are synthetic; some archives are deliberately corrupt."""

import gzip
from base64 import b32encode
from hashlib import sha1
from itertools import accumulate
from random import Random

import pytest

from sluiceway.llm.warc import read_archives, write_archives
from tests.support import collect_sorted_rows, table

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING, digest STRING"


def make_gzip_member(payload: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n line\r\nContent-Length: {len(payload)}\r\n\r\n"
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def test_edge_case_pages_round_trip_and_duplicates_become_revisits_of_max_id(
    spark, tmp_path, as_if_huge
):
    duplicate_html = "<p>é😀</p>\r\n\r\nWARC/1.1\r\n"
    large_html = Random(1).randbytes(400_000).hex()
    pages = [
        (1, "http://a.example/ x\r\nWARC-Type: no", duplicate_html),
        *[(7, None, duplicate_html)] * 2,
        (None, "u", duplicate_html),
    ]
    pages += [
        (2, "u", None),
        (3, "u", ""),
        (4, "u", large_html),
        (4, "u", "ab"),
        (5, "u", "ab"),
    ]
    manifest_df = write_archives(
        table(spark, [(*page, "own") for page in pages], PAGES_SCHEMA),
        f"{tmp_path}/my crawl",
        2,
    )
    records = read_archives(
        spark, f"{tmp_path}/my crawl", split_bytes=100_000
    ).collect()

    id_fields = ["warc-page-id", "warc-refers-to-page-id"]
    actual = [
        (*[row.headers.get(name, "") for name in id_fields], row.payload)
        for row in records
    ]
    assert sorted(actual) == [
        ("", "7", b""),
        ("1", "7", b""),
        ("2", "", b""),
        ("3", "", b""),
        ("4", "", large_html.encode()),
        ("4", "5", b""),
        ("5", "", b"ab"),
        *[("7", "", duplicate_html.encode())] * 2,
    ]
    payloads = {
        row.headers["warc-record-id"]: row.payload
        for row in records
        if row.record_type == "response"
    }
    for row in records:
        payload = payloads[
            row.headers[
                "warc-refers-to" if row.record_type == "revisit" else "warc-record-id"
            ]
        ]
        assert (
            row.headers["warc-payload-digest"]
            == f"sha1:{b32encode(sha1(payload).digest()).decode()}"
        )
        assert row.http_headers["content-length"] == str(len(payload))
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "my crawl").iterdir()
    )
    assert (
        decompressed.count(b"\r\nWARC-Type: ")
        == sum(file.records for file in manifest_df.collect())
        == len(pages)
    )


@pytest.mark.parametrize("split_bytes", [997, 70_000, 10**9])
def test_records_are_independent_of_split_size_with_nested_and_corrupt_members(
    spark, tmp_path, split_bytes
):
    rng = Random(2)
    payloads = [rng.randbytes(rng.randrange(6000)) + b"\x1f\x8b\x08" for _ in range(80)]
    # This payload is stored uncompressed, so its nested records look like top-level records.
    payloads[10] = b"".join(make_gzip_member(rng.randbytes(1500)) for _ in range(60))
    members = [
        make_gzip_member(payload, level=0 if i == 10 else 6)
        for i, payload in enumerate(payloads)
    ]
    members[45], members[79] = members[45][:-9] + b"garbage", members[79][:-3]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))

    records_df = read_archives(spark, str(tmp_path), split_bytes)
    offsets = accumulate(map(len, members), initial=0)
    assert sorted(
        records_df.select(
            "offset", "length", "record_type", "headers.note", "payload"
        ).collect()
    ) == [
        (
            offset,
            len(member),
            *(
                ("damaged", None, None)
                if i in (45, 79)
                else ("resource", "folded line", payload)
            ),
        )
        for i, (offset, member, payload) in enumerate(zip(offsets, members, payloads))
    ]


def test_empty_input_writes_no_records_and_existing_output_dir_raises(spark, tmp_path):
    assert write_archives(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/crawl").isEmpty()
    assert collect_sorted_rows(read_archives(spark, f"{tmp_path}/crawl")) == []
    with pytest.raises(FileExistsError):
        write_archives(table(spark, [], PAGES_SCHEMA), f"{tmp_path}/crawl")
