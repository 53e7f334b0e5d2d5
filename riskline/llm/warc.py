"""WARC derivatives: metadata and plain-text records made from responses.

Each response record gives a ``metadata`` record with its source's headers and
digests and, if it holds text, a ``conversion`` record with the page's text.  Both
name the response in ``WARC-Refers-To``, and each other in ``WARC-Concurrent-To``.
"""
from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = "warc_type string, record_id string, refers_to string, target_uri string, date string, block_digest string, payload_digest string, content string, record binary"

#: What begins a part of a page that isn't shown, and what ends each.
_HIDES = re.compile(r"(?i)<(?:(script|style|noscript|template|head)\b|!--)")
_ENDS = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("script", "style", "noscript", "template", "head")} | {"": re.compile("-->")}
_BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|blockquote|pre)\b[^>]*>")
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_TEXT_TYPE = re.compile(r"(?i)\s*(?:text/|application/(?:[\w.+-]+\+)?(?:xml|json|javascript)\s*(?:;|$))")
#: Bytes that text does not have near its beginning.
_BINARY = re.compile(rb"%PDF-|[\x00-\x08\x0b\x0e-\x1a\x1c-\x1f]")
_CHUNK = re.compile(rb"[ \t]*([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_CHARSET = re.compile(r"(?i)charset=[\"']?([\w.:-]+)")


def digest(data: bytes) -> str:
    """SHA-1 in base 32, as WARC headers state it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def headers_of(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, headers and body of a WARC or HTTP message.  Without an empty line there is no body."""
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return first, [(name.strip(), value.strip()) for name, _, value in pairs], body


def record_bytes(headers: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A WARC 1.1 record; headers without a value are left out."""
    lines = [f"{name}: {value}" for name, value in [*headers, ("Content-Length", str(len(block)))] if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def shown_parts(page: str) -> str:
    """A page without its hidden parts; a part that never ends is shown."""
    parts, kept, at, endless = [], 0, 0, set()
    while begin := _HIDES.search(page, at):
        kind, at = (begin[1] or "").lower(), begin.end()
        end = None if kind in endless else _ENDS[kind].search(page, at)
        if end:
            parts += [page[kept:begin.start()], " "]
            kept = at = end.end()
        else:
            endless.add(kind)  # nor does any later one
    return "".join([*parts, page[kept:]])


def plain_text(page: str) -> str:
    """The text of an HTML page, a line for each block."""
    page = shown_parts(page)
    last = page.rfind(">") + 1  # no tag ends after it
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", page[:last])) + page[last:])
    return "\n".join(line for part in text.split("\n") if (line := " ".join(part.split())))


def without_chunks(body: bytes) -> bytes:
    """A body without its chunk sizes; one that has none, though its headers say so, stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        at = size.end() + int(size[1], 16)
        parts.append(body[size.end():at])
        if at == size.end():
            break
        at += 2 if body[at:at + 2] == b"\r\n" else 1
    return b"".join(parts) if parts else body


def _inflate(body: bytes, bits: int) -> bytes:
    parts = []
    while body:
        member = zlib.decompressobj(bits)
        try:
            for k in range(0, len(body), 4096):
                parts.append(member.decompress(body[k:k + 4096]))
                if member.eof:
                    break
        except zlib.error:
            break
        body = member.unused_data + body[k + 4096:] if member.eof else b""
    return b"".join(parts)


def _unpack(body: bytes, codec: str) -> bytes:
    parts = []
    try:
        with pa.input_stream(pa.py_buffer(body), compression=codec) as stream:
            while part := stream.read(4096):
                parts.append(part)
    except OSError:
        pass
    return b"".join(parts)


def decoded(body: bytes, codings: str) -> bytes | None:
    """A body without the codings of a ``Transfer-Encoding`` or ``Content-Encoding`` header, the last one first.

    Of a damaged or cut body, what can be read is returned.  A body that isn't in the
    coding at all was stored decoded and stays as it is.  Null for an unknown coding.
    """
    for coding in reversed([c.split(";")[0].strip().lower() for c in codings.split(",")]):
        if coding == "chunked":
            body = without_chunks(body)
        elif coding in ("gzip", "x-gzip"):
            body = _inflate(body, 31) if body.startswith(b"\x1f\x8b") else body
        elif coding == "deflate":
            body = _inflate(body, 15) or _inflate(body, -15) or body
        elif coding in ("br", "zstd"):
            body = _unpack(body, {"br": "brotli"}.get(coding, coding)) or body
        elif coding not in ("", "identity"):
            return None
    return body


def page_text(body: bytes | None, kind: str) -> str | None:
    """The text of a decoded body of the given ``Content-Type``; null if it isn't text."""
    if body is None or (not _TEXT_TYPE.match(kind) if kind else _BINARY.search(body[:1445])):
        return None
    try:
        return plain_text(body.decode((_CHARSET.search(kind) or [None, "utf-8"])[1], "replace"))
    except LookupError:
        return plain_text(body.decode("utf-8", "replace"))


def derive(record: bytes) -> list[tuple]:
    """The metadata record of a response, and the conversion record if it holds text; none for anything else."""
    first, pairs, rest = headers_of(record)
    own = {name.lower(): value for name, value in pairs}
    source = own.get("warc-record-id")
    if not first.startswith("WARC/") or own.get("warc-type") != "response" or not source:
        return []
    size = own.get("content-length", "")
    block = rest[:int(size)] if size.isdigit() else rest.removesuffix(b"\r\n\r\n")
    status, sent, payload = headers_of(block)
    header = lambda name: ", ".join(v for n, v in sent if n.lower() == name)
    # The payload is what was sent without its transfer coding, but still compressed.
    whole = decoded(payload, header("transfer-encoding"))
    payload = payload if whole is None else whole
    text = page_text(whole if whole is None else decoded(whole, header("content-encoding")), next((v for n, v in sent if n.lower() == "content-type"), ""))
    uri, date = own.get("warc-target-uri"), own.get("warc-date")
    payload_digest = own.get("warc-payload-digest") or digest(payload)
    fields = [("source-status", status), *((f"source-header-{n.lower()}", v) for n, v in sent), ("source-block-digest", own.get("warc-block-digest") or digest(block)), ("source-payload-digest", payload_digest)]
    contents = [("metadata", "application/warc-fields", "".join(f"{n}: {v}\r\n" for n, v in fields))]
    if text is not None:
        contents.append(("conversion", "text/plain; charset=utf-8", text))
    # Names follow from the source's, so a repeated task makes the same records.
    names = {k: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{k}')}>" for k, *_ in contents}
    out = []
    for (k, media, text), other in zip(contents, ("conversion", "metadata")):
        data = text.encode("utf-8", "replace")
        made = record_bytes([("WARC-Type", k), ("WARC-Record-ID", names[k]), ("WARC-Refers-To", source), ("WARC-Concurrent-To", names.get(other)), ("WARC-Target-URI", uri),
                             ("WARC-Date", date), ("WARC-Block-Digest", digest(data)), ("Content-Type", media)], data)
        out.append((k, names[k], source, uri, date, digest(data), payload_digest, text, made))
    return out


def _derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    for batch in batches:
        for k in range(0, len(batch), 500):
            yield pd.DataFrame([r for record in batch["record"][k:k + 500] if record is not None for r in derive(bytes(record))], columns=names)


def derived_records(responses: DataFrame) -> DataFrame:
    """Rows for each response in the binary column ``record``: its fields, its text if it has any, and the whole new records.

    Bodies are read without the codings that their HTTP headers state.
    Records of other types, null and damaged ones give no rows; a repeated record
    gives the same rows again.  Other columns are ignored.
    """
    return responses.select(F.col("record").cast("binary")).mapInPandas(_derive, RECORDS)
