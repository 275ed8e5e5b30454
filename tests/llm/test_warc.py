"""Tests for reading, writing and deduplicating WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest

from dockcast.frames import create_small_df
from dockcast.llm import warc
from dockcast.llm.warc_format import parse_archive
from tests.llm.support import with_conflicting_columns
from tests.support import collect_by_key, rows

AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999
RECORD_LIKE_PAYLOAD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\0" * 30
)


def round_trip_warc(spark, output_dir, pages: list[tuple], **options):
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, "page_id long, url string, html string")
    )
    warc.write_archives(
        warc.deduplicate(warc.build_response_records(pages_df)),
        str(output_dir),
        **options,
    )
    return warc.read_archives(spark, str(output_dir))


def read_gzip_members(path: Path) -> list[bytes]:
    members, remaining = [], path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    return members


def build_raw_warc_record(
    record_type: str, record_number: int, block: bytes, extra_headers: str = ""
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID:\r\n <urn:n:{record_number}>\r\n{extra_headers}"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_round_trip_preserves_edge_case_payloads(spark, tmp_path):
    htmls = (
        [AT_LIMIT] * 3
        + [BELOW_LIMIT] * 2
        + [None, ""]
        + [RECORD_LIKE_PAYLOAD] * 2
        + ["big " * 4_500_000]
    )
    pages = [(n, f"https://example.org/{n}", html) for n, html in enumerate(htmls)]
    edge_case_pages = [
        pages[2],
        (None, None, AT_LIMIT),
        (20, "https://example.org/a b\r\nWARC-Type: x", ""),
    ]
    restored = collect_by_key(
        warc.restore_payloads(
            round_trip_warc(spark, tmp_path / "a", pages + edge_case_pages)
        ),
        "page_id",
    )

    expected_revisits = {0: 2, 1: 2, None: 2, 7: 8}
    for page_id, _, html in pages + edge_case_pages:
        row = restored[page_id]
        payload = (html or "").encode()
        assert (row.payload, row.payload_bytes) == (payload, len(payload))
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert (row.record_type == "revisit", row.refers_to) == (
            page_id in expected_revisits,
            expected_revisits.get(page_id),
        )
    assert (restored[None].url, restored[20].url) == (
        None,
        "https://example.org/a%20b%0D%0AWARC-Type:%20x",
    )


def test_writes_one_gzip_member_per_record_with_recomputed_headers(spark, tmp_path):
    pages = [(n, f"https://example.org/{n}", AT_LIMIT) for n in range(5)]
    records = collect_by_key(
        round_trip_warc(spark, tmp_path / "a", pages, archive_bytes=600), "page_id"
    )
    archives = [read_gzip_members(path) for path in (tmp_path / "a").glob("*.warc.gz")]
    assert sum(map(len, archives)) == 5 and max(map(len, archives)) <= 2
    for record in (record for archive in archives for record in archive):
        header, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert int(fields["Content-Length"]) == len(block)
        assert (
            fields["WARC-Block-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        )
        if fields["WARC-Type"] == "revisit":
            assert (
                fields["WARC-Refers-To"] == f"<{records[4].record_id}>"
                and len(block) < 100
            )
            assert fields["WARC-Refers-To-Target-URI"] == "https://example.org/4"


def test_merging_archives_points_all_revisits_to_retained_response(spark, tmp_path):
    for name, ids in ("first", [1, 2]), ("second", [3, 4]):
        round_trip_warc(
            spark,
            tmp_path / "crawls" / name,
            [(n, f"https://example.org/{n}", AT_LIMIT) for n in ids],
        )
    warc.write_archives(
        warc.deduplicate(warc.read_archives(spark, f"{tmp_path}/crawls/*")),
        f"{tmp_path}/merged",
    )
    merged = collect_by_key(warc.read_archives(spark, f"{tmp_path}/merged"), "page_id")
    assert [merged[n].original.record_id for n in (1, 2, 3)] == 3 * [
        merged[4].record_id
    ]
    assert [n for n in merged if merged[n].payload is not None] == [4]


def test_resolves_revisits_in_external_archives_and_leaves_orphans_null(
    spark, tmp_path
):
    raw_records = [
        build_raw_warc_record("warcinfo", 0, b"software: none"),
        build_raw_warc_record(
            "response",
            1,
            b"HTTP/1.0 200 OK\n\nbody",
            "Content-Type: application/http\r\n",
        ),
        build_raw_warc_record(
            "revisit",
            2,
            b"",
            f"WARC-Payload-Digest: SHA1:{hashlib.sha1(b'body').hexdigest()}\r\n",
        ),
        build_raw_warc_record(
            "revisit", 3, b"", f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"
        ),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(raw_records))
    resolved_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    expected = [
        ("urn:n:1", 4, "urn:n:1"),
        ("urn:n:2", 4, "urn:n:1"),
        ("urn:n:3", None, None),
    ]
    assert (
        rows(resolved_df, "record_id", "payload_bytes", "payload_record_id") == expected
    )


def test_truncated_archive_raises_with_file_name(spark, tmp_path):
    record = build_raw_warc_record("response", 1, b"0123456789")
    with pytest.raises(ValueError, match="cut short"):
        list(parse_archive(record[:-8]))
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-12])
    with pytest.raises(Exception, match="cut.warc.gz is not a whole archive"):
        warc.read_archives(spark, str(tmp_path)).collect()
