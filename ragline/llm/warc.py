"""Derived WARC records: metadata and plain text for every web response.

Each response record yields a metadata record with its source's headers and digests and, if its body is HTML or
plain text, a conversion record with the readable text. Both name the response in
WARC-Refers-To and each other in WARC-Concurrent-To, and their ids follow from the
response's id, so that building them again gives the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragline.llm.workers import prepare_workers

#: Elements whose content isn't text for readers, with comments.
_UNREAD = re.compile(r"<!--.*?-->|<(script|style|noscript|template|head|svg)\b[^>]*>.*?</\1\s*>", re.I | re.S)
_BREAKS = re.compile(r"<(?:/?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|header|footer|blockquote|pre|hr)\b)[^>]*>", re.I)
_TAGS = re.compile(r"</?[a-zA-Z!][^>]*>")
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def parse_headers(raw: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line, and names and values of a header block; continued lines are joined."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", raw).decode("utf-8", "replace").splitlines() or [""]
    return first, [(name.strip(), value.strip()) for name, colon, value in (line.partition(":") for line in lines) if colon]


def split_block(raw: bytes) -> tuple[bytes, bytes]:
    """What stands before and after the first empty line."""
    end = re.search(rb"\r?\n\r?\n", raw)
    return (raw[: end.start()], raw[end.end() :]) if end else (raw, b"")


def header(headers: list[tuple[str, str]], name: str) -> str | None:
    return next((v for n, v in headers if n.lower() == name.lower()), None)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def body_of(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """An HTTP body without chunks and compression; as it is if it can't be undone."""
    if "chunked" in (header(headers, "Transfer-Encoding") or "").lower():
        parts, rest = [], body
        while (line := re.match(rb"([0-9a-fA-F]+)[^\r\n]*\r?\n", rest)) and (size := int(line[1], 16)):
            parts.append(rest[line.end() : line.end() + size])
            rest = rest[line.end() + size :].lstrip(b"\r\n")
        body = b"".join(parts) or body
    try:
        coding = (header(headers, "Content-Encoding") or "").lower()
        return gzip.decompress(body) if "gzip" in coding else zlib.decompress(body) if "deflate" in coding else body
    except (OSError, EOFError, zlib.error):
        return body


def readable_text(page: str) -> str:
    """The text of an HTML page, one line per block, without white space at the ends of lines and empty lines."""
    page = _TAGS.sub("", _BREAKS.sub("\n", _UNREAD.sub(" ", page)))
    lines = (" ".join(line.split()) for line in html.unescape(page).splitlines())
    return "\n".join(line for line in lines if line)


def build_record(kind: str, record_id: str, headers: list[tuple[str, str | None]], content_type: str, block: bytes) -> bytes:
    """A whole WARC/1.1 record; headers without a value are left out."""
    lines = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *headers, ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    return "".join(["WARC/1.1\r\n", *(f"{n}: {v}\r\n" for n, v in lines if v), "\r\n"]).encode() + block + b"\r\n\r\n"


def derive(record: bytes | None) -> list[tuple]:
    """Derived records of one response: (type, record id, refers_to, target URI, payload digest, text, record).

    Nothing comes of null, of other types of record, or of a record without an id. A
    missing payload digest is worked out from the body as stored.
    """
    head, block = split_block(record or b"")
    _, source = parse_headers(head)
    source_id, size = header(source, "WARC-Record-ID"), header(source, "Content-Length") or ""
    if (header(source, "WARC-Type") or "").lower() != "response" or not source_id:
        return []
    block = block[: int(size)] if size.isdigit() else block
    raw_http, stored = split_block(block)
    status, http = parse_headers(raw_http)
    payload = header(source, "WARC-Payload-Digest") or digest(stored)
    uri, date = header(source, "WARC-Target-URI"), header(source, "WARC-Date")
    own_id = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source_id + kind)}>" for kind in ("metadata", "conversion")}
    media = (header(http, "Content-Type") or "").lower()
    text = None
    if media.startswith(("text/html", "application/xhtml", "text/plain")):
        body = body_of(http, stored)
        charset = _CHARSET.search(media) or _CHARSET.search(body[:1024].decode("latin-1"))
        try:
            decoded = body.decode(charset[1] if charset else "utf-8", "replace")
        except LookupError:
            decoded = body.decode("utf-8", "replace")
        text = decoded if media.startswith("text/plain") else readable_text(decoded)
    links = lambda other: [("WARC-Refers-To", source_id), ("WARC-Concurrent-To", own_id[other] if text is not None else None), ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Warcinfo-ID", header(source, "WARC-Warcinfo-ID"))]
    fields = [("http-status", status), *((f"source-{n}", v) for n, v in source), *((f"http-{n}", v) for n, v in http), ("payload-digest", payload)]
    about = "".join(f"{n}: {v}\r\n" for n, v in fields).encode()
    made = [("metadata", own_id["metadata"], source_id, uri, payload, None, build_record("metadata", own_id["metadata"], links("conversion"), "application/warc-fields", about))]
    if text is not None:
        made.append(("conversion", own_id["conversion"], source_id, uri, payload, text, build_record("conversion", own_id["conversion"], links("metadata"), "text/plain; charset=utf-8", text.encode("utf-8", "replace"))))
    return made


def derived_records(responses: DataFrame, id_column: str, record_column: str = "record") -> DataFrame:
    """Build the derived records of all response records (binary, one whole WARC record per row).

    Returns (id, type, record_id, refers_to, target_uri, payload_digest, text, record), up to two rows per row.
    """
    prepare_workers(responses.sparkSession)
    names = ["type", "record_id", "refers_to", "target_uri", "payload_digest", "text", "record"]
    key = T.StructField("id", responses.schema[id_column].dataType)
    kinds = [T.StructField(n, T.BinaryType() if n == "record" else T.StringType()) for n in names]

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, *made) for i, record in zip(batch["id"], batch["record"]) for made in derive(record)]
            yield pd.DataFrame(rows, columns=["id", *names])

    rows = responses.select(F.col(id_column).alias("id"), F.col(record_column).alias("record"))
    return rows.mapInPandas(of_batches, T.StructType([key, *kinds]))
