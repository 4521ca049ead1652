"""Header column expressions and a streaming parser for the WARC 1.1 format (ISO 28500)."""

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_replace,
    substring,
    translate,
    when,
)

RECORD_END = b"\r\n\r\n"

# Spark's conv() and RFC 4648 use different base32 alphabets.
_SPARK_BASE32_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_RFC_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FIELD = re.compile(r"^([^:\s]+):[ \t]*(.*?)[ \t]*\r?$", re.MULTILINE)


class CorruptRecordError(ValueError):
    """Raised when a record is malformed, is truncated or doesn't match a declared digest."""


class Record(NamedTuple):
    """A parsed WARC record. ``header + payload + RECORD_END`` reproduces its exact bytes."""

    fields: dict[str, str]
    header: bytes
    payload: bytes


def sha1_base32(content: Column | str) -> Column:
    """Return the base32 SHA-1 digest conventionally used in WARC files.

    Each chunk of ten hex digits is converted to eight base32 digits.
    """
    hex_digest = F.sha1(content)
    chunks = (
        lpad(conv(substring(hex_digest, pos, 10), 16, 32), 8, "0")
        for pos in (1, 11, 21, 31)
    )
    return translate(concat(*chunks), _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET)


def build_capture_header(
    record_id: Column,
    url: Column,
    date: str,
    sha1: Column,
    size: Column,
    original_id: Column,
) -> Column:
    """Build a page's WARC and HTTP headers, as a revisit record if ``original_id`` is not null."""
    is_revisit = original_id.isNotNull()
    http_header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        size,
    )
    sanitized_url = regexp_replace(
        regexp_replace(url, r"[\x00-\x1F\x7F]", ""), " ", "%20"
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": record_id,
        "WARC-Date": lit(date),
        "WARC-Target-URI": coalesce(nullif(sanitized_url, lit("")), lit("about:blank")),
        "WARC-Refers-To": original_id,
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(size),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )


def _verify_digest(content: bytes, declared: str | None) -> None:
    label, _, value = (declared or "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = digest.hex().upper(), b32encode(digest).decode().rstrip("=")
        if value.upper().rstrip("=") not in encoded_digests:
            raise CorruptRecordError(
                f"The content does not match its digest {declared}"
            )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed WARC stream. Field names are lowercased."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise CorruptRecordError(f"A record cannot start with {line[:40]!r}")
        lines = [line]
        while lines[-1] not in (b"\r\n", b"\n", b""):
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        field_matches = _HEADER_FIELD.findall(warc_header.decode(errors="replace"))
        fields = {name.lower(): value for name, value in field_matches}
        if not fields.get("content-length", "").isdecimal():
            raise CorruptRecordError(
                f"No valid Content-Length in {warc_header[:200]!r}"
            )
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise CorruptRecordError(
                f"Record {fields.get('warc-record-id')} is cut short"
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        http_header_end = _BLANK_LINE.search(block) if is_http else None
        payload_offset = http_header_end.end() if http_header_end else 0
        _verify_digest(block, fields.get("warc-block-digest"))
        is_partial = fields.keys() & {"warc-truncated", "warc-segment-number"}
        if fields.get("warc-type") != "revisit" and not is_partial:
            _verify_digest(block[payload_offset:], fields.get("warc-payload-digest"))
        yield Record(
            fields, warc_header + block[:payload_offset], block[payload_offset:]
        )
