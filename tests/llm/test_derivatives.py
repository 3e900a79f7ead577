import base64
import gzip
import hashlib
import json
import random

import pytest

from logtally.llm.derivatives import derive_records
from logtally.llm.warc import (
    headers_to_dict,
    format_record,
    read_warc,
    split_message,
    stream_warc,
    write_warc,
)
from tests.llm.corpora import sort_rows, table, with_clashing_columns

PAGE_HTML = "<title>Café</title><meta name=a content=b><p>Crème &amp; <a href='/x?a&amp;b'>more</a><p>2"
EXPECTED_TEXT = "Crème & more\n2"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response(record_id, payload, *http_headers, digest=None, kind="response"):
    """Build a synthetic WARC record containing an HTTP response."""
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    warc_headers = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:test:{record_id}>"),
        ("WARC-Date", "2024-01-02T03:04:05Z"),
        ("WARC-Target-URI", f"http://site.example/{record_id}"),
        ("WARC-Payload-Digest", digest or sha1(payload)),
        ("WARC-Block-Digest", sha1(block)),
    ]
    return format_record(warc_headers, block)


def collect_derived_records(spark, *records):
    input_df = with_clashing_columns(
        table(spark, "no int, record binary", enumerate(records))
    )
    return sorted(
        derive_records(input_df).collect(), key=lambda r: (r.source.no, r.record_type)
    )


def parse_record(row):
    _, header_pairs, body = split_message(bytes(row.record))
    headers = headers_to_dict(header_pairs)
    block = body.removesuffix(b"\r\n\r\n")
    assert int(headers["content-length"]) == len(block) == row.content_length
    assert headers["warc-block-digest"] == sha1(block) == row.block_digest
    return headers, block.decode()


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    source = make_response(
        1, PAGE_HTML.encode(), "Content-Type: text/html", "Via: a", "Via: b,", " folded"
    )
    conversion, metadata = collect_derived_records(spark, source)
    (text_headers, text), (meta_headers, meta_json) = parse_record(
        conversion
    ), parse_record(metadata)
    meta_json = json.loads(meta_json)
    assert text == EXPECTED_TEXT
    assert (
        text_headers["warc-refers-to"]
        == meta_headers["warc-refers-to"]
        == "<urn:test:1>"
    )
    assert (
        meta_headers["warc-concurrent-to"]
        == text_headers["warc-record-id"]
        != meta_headers["warc-record-id"]
    )
    assert meta_headers["warc-refers-to-date"] == "2024-01-02T03:04:05Z"
    assert list(map(tuple, meta_json["warc"]["headers"])) == split_message(source)[1]
    assert meta_json["http"]["headers"][1:] == [["Via", "a"], ["Via", "b, folded"]]
    assert (
        meta_json["payload"]["digest"]
        == metadata.source_payload_digest
        == sha1(PAGE_HTML.encode())
    )
    assert meta_json["html"] == {
        "title": "Café",
        "metas": [{"name": "a", "content": "b"}],
        "links": [{"tag": "a", "url": "/x?a&b", "text": "more"}],
    }
    assert metadata.source_digests_ok and metadata.source.record_type == "record_type"
    assert collect_derived_records(spark, source) == [conversion, metadata]


def test_decodes_transfer_encodings_and_charsets(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunked = b"5\r\n%b\r\n%x;x=y\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    rows = collect_derived_records(
        spark,
        make_response(
            0, chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        make_response(
            1,
            PAGE_HTML.encode("latin-1"),
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        make_response(
            2,
            f"<meta charset=cp1252>{PAGE_HTML}".encode("cp1252"),
            "Content-Type: text/html",
        ),
        make_response(3, PAGE_HTML.encode("utf-16"), "Content-Type: text/html"),
        make_response(
            4, PAGE_HTML.encode(), "Content-Type: text/html; charset=unheard-of"
        ),
        make_response(5, EXPECTED_TEXT.encode(), "Content-Type: text/plain"),
    )
    assert [parse_record(row)[1] for row in rows[::2]] == [EXPECTED_TEXT] * 6


def test_handles_malformed_and_edge_case_records(spark):
    # The corruption in these records is synthetic.
    rows = collect_derived_records(
        spark,
        None,
        make_response(1, b"cut off in the middle")[:-12],
        make_response(2, b"", kind="request"),
        make_response(3, b"\x89PNG\x00", "Content-Type: image/png"),
        make_response(4, b"not packed", "Content-Encoding: gzip"),
        make_response(
            5, b"", "Content-Type: text/html", digest=sha1(b"something else")
        ),
        make_response(6, b"<p>long" * 100_000),
    )
    assert [
        (r.source.no, r.record_type, r.problem, r.source_digests_ok) for r in rows
    ] == [
        (0, None, "unreadable record", None),
        (1, None, "unreadable record", None),
        (3, "metadata", None, True),
        (4, "metadata", "unreadable payload", True),
        (5, "conversion", None, False),
        (5, "metadata", None, False),
        (6, "conversion", None, True),
        (6, "metadata", None, True),
    ]
    assert rows[-2].content_length == 5 * 100_000 - 1
    assert derive_records(table(spark, "record binary", [])).isEmpty()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_files_round_trip_byte_for_byte(spark, tmp_path, compression):
    records = [
        (make_response(n, bytes(range(256)) * n + b"\r\n\r\nWARC/1.1\r\n"),)
        for n in range(9)
    ]
    folder = str(tmp_path / "archive")
    write_warc(table(spark, "record binary", [*records, (None,)]), folder, compression)
    assert sort_rows(read_warc(spark, folder).select("record").collect()) == sort_rows(
        records
    )


def test_truncated_file_yields_complete_records_and_one_error(spark, tmp_path):
    gzip_members = b"".join(
        gzip.compress(make_response(n, PAGE_HTML.encode())) for n in range(3)
    )
    (tmp_path / "crawl.warc.gz").write_bytes(gzip_members[:-40])
    derived_df = derive_records(read_warc(spark, str(tmp_path)))
    assert sort_rows(
        derived_df.select("source.record_no", "problem").distinct().collect()
    ) == [
        (0, None),
        (1, None),
        (2, "unreadable record"),
    ]


def test_stream_warc_matches_read_warc_for_arbitrary_payloads(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r\n",
        b"\xff\x00",
        b"x" * 5000,
        make_response(0, b"nested"),
    ]
    expected = []
    for file_no in range(12):
        blocks = [
            b"".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(60)
        ]
        records = [
            format_record([("WARC-Type", "resource")], block) for block in blocks
        ]
        (tmp_path / f"{file_no}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
        expected += [
            (f"{file_no}.warc.gz", *indexed_record)
            for indexed_record in enumerate(records)
        ]
    # Simulate truncation: the record is missing the last byte of its block.
    (tmp_path / "short.warc.gz").write_bytes(
        gzip.compress(make_response(1, b"text")[:-5])
    )
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))

    for reader in (stream_warc, read_warc):
        rows = reader(spark, str(tmp_path)).collect()
        actual = [
            (path.rpartition("/")[2], record_no, bytes(record))
            for path, record_no, record in rows
        ]
        assert sorted(actual) == sorted([*expected, ("short.warc.gz", 0, b"")])


def test_stream_warc_raises_on_truncated_gzip(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(make_response(1, PAGE_HTML.encode()))[:-40]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        stream_warc(spark, str(tmp_path)).collect()
