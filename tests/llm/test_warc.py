import base64
import gzip
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from roadlens.llm import queries
from roadlens.llm.warc import (
    REVISIT_PROFILE,
    read_archives,
    resolve_revisits,
    write_archives,
)
from roadlens.operators.rows import create_local_dataframe
from tests.llm.support import collect_by_id, with_clashing_columns

CAPTURES_SCHEMA = "page_id BIGINT, url STRING, payload BINARY"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(spark, folder, rows, **write_options):
    write_archives(
        with_clashing_columns(
            create_local_dataframe(spark, rows, CAPTURES_SCHEMA)
        ).coalesce(2),
        str(folder),
        **write_options,
    )
    return resolve_revisits(read_archives(spark, str(folder)))


def read_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(remaining)
        assert decompressor.eof
        remaining = decompressor.unused_data


def test_round_trip_preserves_edge_case_captures(spark, tmp_path):
    # One payload and one URL are crafted to look like WARC headers.
    header_like_payload = (
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00\xff\x1f\x8b"
    )
    large_payload = b"x" * 2**24
    rows = [
        (1, "u", header_like_payload),
        (5, "a b\r\nPage-ID: 9", header_like_payload),
        (None, "u", header_like_payload),
        (2, None, None),
        (3, "é", b""),
    ]
    rows += [
        (4, "u", large_payload),
        (7, "u", b"tie"),
        (7, "v", b"tie"),
        (6, "u", b"tie"),
        (6, "u", b"tie"),
        (6, "u", b"own"),
    ]
    records = round_trip(spark, tmp_path / "out", rows).collect()

    refers_to = [5, None, 5, 3, None, None, None, None, 7, 7, None]
    expected = [
        (page_id, payload or b"", original_id)
        for (page_id, _, payload), original_id in zip(rows, refers_to)
    ]
    assert Counter(
        (row.page_id, row.payload, row.refers_to) for row in records
    ) == Counter(expected)
    for row in records:
        assert (row.payload_bytes, row.payload_digest) == (
            len(row.payload),
            digest(row.payload),
        )
        assert row.record_type == ("response" if row.refers_to is None else "revisit")
    assert {row.url for row in records} == {
        "u",
        "v",
        "é",
        "about:blank",
        "a%20b%0D%0APage-ID:%209",
    }
    responses = {row.record_id: row.page_id for row in records if row.refers_to is None}
    assert all(responses.get(row.refers_to_record) == row.refers_to for row in records)


def test_writes_one_standard_record_per_gzip_member(spark, tmp_path):
    rows = [
        (1, "http://a.example/", b"<p>hi</p>"),
        (2, "http://b.example/", b"<p>hi</p>"),
    ]
    round_trip(
        spark,
        tmp_path / "out",
        rows,
        captured_at=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC),
    )

    records = {}
    for member in (
        member
        for path in (tmp_path / "out").glob("part-*.warc.gz")
        for member in read_gzip_members(path)
    ):
        header, _, block = member.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        version_line, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version_line, fields["WARC-Date"]) == (
            "WARC/1.1",
            "2024-05-06T07:08:09Z",
        )
        assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
            str(len(block)),
            f"sha1:{digest(block)}",
        )
        records[fields["WARC-Type"]] = fields, block

    (response, response_block), (revisit, revisit_block) = (
        records["response"],
        records["revisit"],
    )
    assert response_block == revisit_block + b"<p>hi</p>" and revisit_block.startswith(
        b"HTTP/1.1 200 OK\r\n"
    )
    assert (revisit["WARC-Refers-To"], revisit["WARC-Profile"]) == (
        response["WARC-Record-ID"],
        REVISIT_PROFILE,
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.example/"


def test_small_payloads_skip_deduplication_and_file_size_is_bounded(spark, tmp_path):
    rows = [(index, "u", b"same") for index in range(3000)] + [
        (3000, "u", b"no"),
        (3001, "u", b"no"),
    ]
    rows += [
        (4000 + index, "u", hashlib.shake_128(bytes(index)).digest(2**20))
        for index in range(6)
    ]
    records = round_trip(
        spark, tmp_path / "out", rows, min_payload_bytes=4, archive_bytes=2**20
    )

    assert dict(records.groupBy("refers_to").count().collect()) == {2999: 2999, None: 9}
    assert (
        max(path.stat().st_size for path in (tmp_path / "out").glob("*.warc.gz"))
        < 2.1 * 2**20
    )


def test_reads_uncompressed_third_party_archives_and_raises_on_corruption(
    spark, tmp_path
):
    # Synthetic records; the last two files are intentionally corrupted.
    def make_record(record_type, block, declared_payload):
        fields = f"warc-type: {record_type}\r\nWARC-Payload-Digest: sha1:{digest(declared_payload)}\r\nContent-Length: {len(block)}"
        return f"WARC/1.0\r\n{fields}\r\n\r\n".encode() + block + b"\r\n\r\n"

    valid_archive = (
        make_record("warcinfo", b"x", b"x")
        + make_record("revisit", b"", b"elsewhere")
        + make_record("response", b"body", b"body")
    )
    (tmp_path / "sound.warc").write_bytes(valid_archive)
    (tmp_path / "cut.warc").write_bytes(valid_archive[:-6])
    (tmp_path / "changed.warc.gz").write_bytes(
        gzip.compress(make_record("response", b"body", b"other"))
    )

    records_by_type = collect_by_id(
        resolve_revisits(read_archives(spark, str(tmp_path / "sound.warc"))),
        "record_type",
    )
    assert {
        record_type: row.payload for record_type, row in records_by_type.items()
    } == {"response": b"body", "revisit": None}
    for name, expected_error in (
        ("cut.warc", "cut off"),
        ("changed.warc.gz", "does not match its digest"),
    ):
        with pytest.raises(PythonException, match=expected_error):
            read_archives(spark, str(tmp_path / name)).count()


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert round_trip(spark, tmp_path / "out", []).count() == 0


def test_archived_pages_returns_every_page(spark, sample):
    pages = {
        row.page_id: row.html.encode()
        for row in queries.read_table(spark, sample.folder, "pages").collect()
    }
    max_id_by_payload = {payload: page_id for page_id, payload in sorted(pages.items())}
    expected = [
        (
            page_id,
            len(html),
            digest(html),
            *(
                ("response", None)
                if max_id_by_payload[html] == page_id
                else ("revisit", max_id_by_payload[html])
            ),
        )
        for page_id, html in pages.items()
    ]
    assert sorted(
        map(tuple, queries.archived_pages(spark, sample.folder).collect())
    ) == sorted(expected)
