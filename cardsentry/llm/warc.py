"""Derived WARC records: metadata and plain text for archived web responses.

Each response record gives a ``metadata`` record, with the source's headers and the links of
the page, and a ``conversion`` record with its text.  Both refer to the response by its record
id and repeat its address and date, so they can be stored apart from it.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string, "
    "block_digest string, source_block_digest string, source_payload_digest string, text string, record binary"
)

_UNSEEN = re.compile(r"<!--|<(script|style|noscript|template)\b", re.I)
_BREAK = re.compile(
    r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|header|footer|nav|title|head|body|blockquote|pre)|[bh]r)\b[^>]*>", re.I
)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_ANCHOR = re.compile(r"<a\b[^>]*>", re.I)
_LINK = re.compile(r"\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def http_parts(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response block."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines) if name.strip()]
    return status, headers, body


def payload(headers: list[tuple[str, str]], body: bytes) -> bytes:
    """The body as the server meant it: chunks joined and compression undone.

    Archives also store bodies that are decoded already, whatever their headers say; such text is
    taken as it stands.  Other bodies that can't be decoded are empty.
    """
    named = {name.lower(): value.lower() for name, value in headers}
    if "chunked" in named.get("transfer-encoding", ""):
        body = _joined_chunks(body)
    for encoding in reversed([e.strip() for e in named.get("content-encoding", "").split(",")]):
        if encoding in ("", "identity"):
            continue
        decoded = _inflated(body, 47) if encoding in ("gzip", "x-gzip", "deflate") else None
        if decoded is None and _is_text(body):
            return body
        if decoded is None and encoding == "deflate":  # some servers leave the header of the data out
            decoded = _inflated(body, -15)
        if decoded is None:
            return b""
        body = decoded
    return body


def _is_text(body: bytes) -> bool:
    try:
        body.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def _joined_chunks(body: bytes) -> bytes:
    parts, at = [], 0
    while at < len(body):
        line_end = body.find(b"\r\n", at)
        size = body[at:line_end].split(b";")[0].strip() if line_end >= 0 else b""
        if not re.fullmatch(rb"[0-9a-fA-F]{1,16}", size):
            return b"".join(parts) if parts else body
        length, start = int(size, 16), line_end + 2
        if length == 0:
            break
        parts.append(body[start : start + length])
        at = start + length + 2
    return b"".join(parts)


def _inflated(body: bytes, window: int) -> bytes | None:
    """Gzip or zlib data (window 47) or bare deflate data (-15); None for other data.

    Data that was cut off or is followed by something else gives what there is."""
    parts = []
    while body:
        member = zlib.decompressobj(window)
        try:
            parts.append(member.decompress(body))
        except zlib.error:
            return b"".join(parts) if parts else None
        body = member.unused_data
    return b"".join(parts)


def _seen(page: str) -> str:
    """The page without comments, scripts and other content that is not shown, found in one pass."""
    parts, at, unclosed = [], 0, set()
    for opener in _UNSEEN.finditer(page):
        kind = (opener[1] or "").lower()
        if opener.start() < at or kind in unclosed:
            continue
        closer = re.compile(rf"</{kind}\s*>" if kind else "-->", re.I).search(page, opener.end())
        if closer:
            parts.append(page[at : opener.start()])
            at = closer.end()
        else:
            unclosed.add(kind)
    return "".join(parts) + page[at:]


def _tags_and_rest(page: str) -> tuple[str, str]:
    """The page up to its last tag, in which every tag ends, and what follows."""
    end = page.rfind(">") + 1
    return page[:end], page[end:]


def page_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block of it."""
    tagged, rest = _tags_and_rest(_seen(page))
    page = _TAG.sub("", _BREAK.sub("\n", tagged)) + rest
    return _LINES.sub("\n", _SPACES.sub(" ", html.unescape(page))).strip()


def page_links(page: str) -> list[str]:
    """The addresses that a page links to, in order."""
    found = (_LINK.search(anchor[0]) for anchor in _ANCHOR.finditer(_tags_and_rest(page)[0]))
    return [html.unescape(next(filter(None, link.groups()), "")) for link in found if link]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """One WARC 1.1 record; headers without a value are left out."""
    lines = ["WARC/1.1", *(f"{name}: {_one_line(value)}" for name, value in headers if value), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _one_line(value: str) -> str:
    return " ".join(value.split())


def _derived(source: dict) -> Iterator[tuple]:
    block = source["block"] or b""
    status, headers, body = http_parts(block)
    kind = next((value for name, value in headers if name.lower() == "content-type"), "")
    source_digests = source["block_digest"] or digest(block), source["payload_digest"] or digest(body)
    body = payload(headers, body)
    charset = _CHARSET.search(kind) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    markup = "html" in kind.lower() or not kind
    fields = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in headers)]
    fields += zip(("source-block-digest", "source-payload-digest"), source_digests)
    if markup:
        fields += [("outlink", link) for link in page_links(page)]
    described = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in fields).encode()
    converted = page_text(page) if markup else page
    for kind, content_type, data, text in (
        ("metadata", "application/warc-fields", described, None),
        ("conversion", "text/plain; charset=utf-8", converted.encode(), converted),
    ):
        # The id follows from the source, so a repeated run or task gives the same records.
        name = f"{source['record_id']} {source['target_uri']} {digest(block)} {kind}"
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
        own = digest(data)
        headers = [
            ("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source["record_id"]),
            ("WARC-Target-URI", source["target_uri"]), ("WARC-Date", source["warc_date"]),
            ("WARC-Block-Digest", own), ("Content-Type", content_type),
        ]
        yield (
            record_id, kind, source["record_id"], source["target_uri"], source["warc_date"], content_type, own,
            *source_digests, text, warc_record(headers, data),
        )


def derivative_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each response record.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date``, ``block`` (the HTTP response as
    binary) and the digests ``block_digest`` and ``payload_digest``.  Digests of the source are
    kept as given and computed where they are null.  A null or empty block gives records without
    text; other null headers are left out of the records.  Repeated rows give repeated records with
    equal ids.  Chunked and compressed bodies are decoded (see ``payload``); pages that aren't HTML are
    taken as text.  ``record`` is the whole WARC record.
    """
    needed = ["record_id", "target_uri", "warc_date", "block", "block_digest", "payload_digest"]
    source = responses.select(*(F.col(c).cast("binary" if c == "block" else "string").alias(c) for c in needed))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for cut in range(0, batch.num_rows, 200):
                rows = [record for row in batch.slice(cut, 200).to_pylist() for record in _derived(row)]
                columns = [pa.array(c, pa.binary() if n == "record" else pa.string()) for n, c in zip(names, zip(*rows))]
                yield pa.record_batch(columns, names=names)

    return source.mapInArrow(convert, RECORDS)
