"""Derive metadata and plain-text records from WARC response records.

Each response produces a ``metadata`` record whose JSON holds all of its WARC and HTTP headers, its
digests, and the page's title, meta tags and links. An HTML or text response also produces a
``conversion`` record with its visible text. Both refer to the response by id, URI and date, and
the metadata links to the conversion through ``WARC-Concurrent-To``. Ids and dates are derived from
the response, so a retried task writes the same bytes. No shuffle is needed.
"""

import codecs
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from logtally.llm.arrays import arrow_type, batch_by_size, values
from logtally.llm.markup import (
    Element,
    collapse_whitespace,
    iter_elements,
    parse_html,
    extract_visible_text,
)
from logtally.llm.warc import (
    headers_to_dict,
    verify_digest,
    compute_digest,
    format_record,
    split_message,
)

_DERIVED_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, "
    "source_payload_digest string, source_digests_ok boolean, block_digest string, "
    "content_length bigint, problem string, record binary"
)
_BYTES_PER_BATCH = 4 << 20
# Maps each linking HTML tag to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
# The HTML spec requires the charset to be declared within this many bytes.
_CHARSET_SNIFF_BYTES = 1024


def derive_records(
    records: DataFrame, max_inflated_bytes: int = 256 << 20
) -> DataFrame:
    """Return one row per derived ``record``, with its main fields as columns.

    Other input columns are passed through in ``source``. Non-response records are skipped, and
    duplicate records produce identical rows. A null or unreadable record produces one row with only
    ``problem`` set. A payload that fails to decompress, or inflates beyond `max_inflated_bytes`,
    produces a metadata row with ``problem`` set and no conversion. ``source_digests_ok`` indicates
    whether the response's digests are valid, and is null if it has none.
    """
    passthrough_schema = StructType(
        [field for field in records.schema if field.name != "record"]
    )
    passthrough_cols = [
        F.col("`" + name.replace("`", "``") + "`") for name in passthrough_schema.names
    ]
    schema = StructType.fromDDL(_DERIVED_SCHEMA)
    if passthrough_cols:
        schema.add(StructField("source", passthrough_schema.toNullable()))
    row_type = arrow_type(_DERIVED_SCHEMA)

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            derived = (
                (row_no, row)
                for row_no, record in enumerate(values(batch["record"]))
                for row in _derive_rows(record or b"", max_inflated_bytes)
            )
            for chunk in batch_by_size(
                derived, lambda r: len(r[1].get("record", "")), _BYTES_PER_BATCH
            ):
                row_nos, derived_rows = zip(*chunk)
                result = pa.RecordBatch.from_struct_array(
                    pa.array(derived_rows, row_type)
                )
                if batch.num_columns > 1:
                    result = result.append_column(
                        "source", batch["source"].take(list(row_nos))
                    )
                yield result

    source = [F.struct(*passthrough_cols).alias("source")] if passthrough_cols else []
    return records.select(F.col("record").cast("binary"), *source).mapInArrow(
        derive_partition, schema
    )


def _derive_rows(record: bytes, max_inflated_bytes: int) -> list[dict]:
    version, warc_headers, rest = split_message(record)
    warc = headers_to_dict(warc_headers)
    length = warc.get("content-length", "")
    is_complete = re.fullmatch(r"[0-9]{1,18}", length) and int(length) <= len(rest)
    if not (version.startswith("WARC/") and is_complete and warc.get("warc-record-id")):
        return [{"problem": "unreadable record"}]
    if warc.get("warc-type", "").lower() != "response":
        return []

    block = rest[: int(length)]
    status, http_headers, payload = (
        split_message(block) if block.startswith(b"HTTP/") else (None, [], block)
    )
    http = (
        headers_to_dict(http_headers)
        if status
        else {"content-type": warc.get("content-type", "")}
    )
    digest_checks = {
        verify_digest(warc.get("warc-block-digest"), block),
        verify_digest(warc.get("warc-payload-digest"), payload)
        or verify_digest(
            warc.get("warc-payload-digest"), _decode_chunked(payload, http)
        ),
    } - {None}
    common = {
        "refers_to": warc["warc-record-id"],
        "target_uri": warc.get("warc-target-uri"),
        "source_payload_digest": warc.get("warc-payload-digest")
        or compute_digest(payload),
        "source_digests_ok": all(digest_checks) if digest_checks else None,
    }
    body = _decompress(_decode_chunked(payload, http), http, max_inflated_bytes)
    text, page = (
        (None, None)
        if body is None
        else _parse_body(body, http.get("content-type", ""))
    )
    block_digest = warc.get("warc-block-digest") or compute_digest(block)
    metadata = {
        "warc": {"version": version, "headers": warc_headers},
        "http": {"status_line": status, "headers": http_headers},
        "block": {"length": len(block), "digest": block_digest},
        "payload": {"length": len(payload), "digest": common["source_payload_digest"]},
        "digests_ok": common["source_digests_ok"],
        "html": page,
    }
    metadata_json = json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
    if text is None:
        problem = {"problem": "unreadable payload"} if body is None else {}
        return [
            common
            | problem
            | _build_derived_row(warc, "metadata", "application/json", metadata_json)
        ]
    conversion_row = _build_derived_row(
        warc, "conversion", "text/plain; charset=utf-8", text
    )
    metadata_row = _build_derived_row(
        warc, "metadata", "application/json", metadata_json, conversion_row["record_id"]
    )
    return [common | metadata_row, common | conversion_row]


def _build_derived_row(
    source_headers: dict[str, str],
    record_type: str,
    media_type: str,
    content: str,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode()
    source_id = source_headers["warc-record-id"]
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}').urn}>"
    digest = compute_digest(block)
    headers = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", source_headers.get("warc-date")),
        ("WARC-Target-URI", source_headers.get("warc-target-uri")),
        ("WARC-Refers-To", source_id),
        ("WARC-Refers-To-Target-URI", source_headers.get("warc-target-uri")),
        ("WARC-Refers-To-Date", source_headers.get("warc-date")),
        ("WARC-Concurrent-To", concurrent_to),
        ("WARC-Block-Digest", digest),
        ("Content-Type", media_type),
    ]
    return {
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": digest,
        "content_length": len(block),
        "record": format_record(headers, block),
    }


def _decode_chunked(payload: bytes, headers: dict[str, str]) -> bytes:
    """Decode chunked transfer encoding.

    Archives often keep the header on an already decoded payload, which is returned unchanged.
    """
    if "chunked" not in headers.get("transfer-encoding", "").lower():
        return payload
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(payload, position):
        position = size_line.end() + int(size_line[1], 16)
        chunks.append(payload[size_line.end() : position])
    return b"".join(chunks) if chunks else payload


def _decompress(
    payload: bytes, headers: dict[str, str], max_bytes: int
) -> bytes | None:
    if headers.get("content-encoding", "").lower() in ("", "identity"):
        return payload
    # Try a gzip or zlib header first, then the raw deflate stream that some servers send.
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            body = decompressor.decompress(payload, max_bytes)
        except zlib.error:
            continue
        return body if decompressor.eof else None
    return None


def _parse_body(body: bytes, content_type: str) -> tuple[str | None, dict | None]:
    """Return the body's text and page metadata, each None if it does not apply to the content."""
    media_type = content_type.partition(";")[0].strip().lower()
    if "html" in media_type or (not media_type and body.lstrip().startswith(b"<")):
        root = parse_html(_decode_body(body, content_type))
        return extract_visible_text(root), _extract_page_metadata(root)
    return (
        _decode_body(body, content_type) if media_type == "text/plain" else None
    ), None


def _decode_body(body: bytes, content_type: str) -> str:
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", errors="replace")
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode() + b"\n" + body[:_CHARSET_SNIFF_BYTES]
    )
    if (
        charset_match
        and charset_match[1].lower() != b"utf-8"
        and not body.startswith(codecs.BOM_UTF8)
    ):
        try:
            body = body.decode(charset_match[1].decode(), errors="replace").encode(
                errors="replace"
            )
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", errors="replace")


def _extract_page_metadata(root: Element) -> dict:
    titles, metas, links = [], [], []
    for element in iter_elements(root):
        if element.tag == "title":
            titles.append(collapse_whitespace(element.children))
        elif element.tag == "meta":
            metas.append(element.attributes())
        elif element.tag in _LINK_ATTRIBUTES and (
            url := element.attributes().get(_LINK_ATTRIBUTES[element.tag])
        ):
            text = {"text": extract_visible_text(element)} if element.tag == "a" else {}
            links.append({"tag": element.tag, "url": url} | text)
    return {"title": titles[0] if titles else None, "metas": metas, "links": links}
