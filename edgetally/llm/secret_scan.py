"""Secrets in texts: plain patterns plus candidates confirmed by their structure.

Plain kinds, found leftmost and without overlaps: ``assign`` (a password,
token or key name followed by a value), ``access`` (access key ids) and
``hex`` (long hexadecimal runs).

Confirmed kinds are reported only after decoding: ``jwt`` (a signed token
whose first part decodes to a JSON header naming an algorithm), ``der_key``
(base64 or hexadecimal text that decodes to an ASN.1 key whose nested lengths
fill their parents exactly) and ``ssh_key`` (an OpenSSH key whose
length-prefixed fields fill it). Keys may be wrapped into lines; where one ends
is told by its own lengths, so text right behind it does no harm.

Offsets count code points, the end is exclusive. A null text is empty and has
no secrets. Spans of different kinds may overlap. Repeated rows get equal
results. The time a text takes grows with its length, not with its square.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.llm.text import columns, sha256_hex, utf8

PLAIN_KINDS = ("assign", "access", "hex")
KINDS = (*PLAIN_KINDS, "jwt", "der_key", "ssh_key")

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
# The first part of a token, which may have text right before it; the others lie ahead.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]++)(?=\.[A-Za-z0-9_-]++\.([A-Za-z0-9_-]*+))")
# Neither keys nor their parts have more fields than this.
_MOST_FIELDS = 16
# Starts of base64 keys, and hexadecimal of either case. The first characters
# are those of a DER sequence or of the OpenSSH key magic.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNz|AAAA)[A-Za-z0-9+/]{14,}")
_LINE = re.compile(r"[A-Za-z0-9+/]+")
_LINES = re.compile(r"[A-Za-z0-9+/]+(?:\r?\n[A-Za-z0-9+/]+)*")
_BREAK = re.compile(r"[\r\n]+")
_PADDING = re.compile("={0,2}")
_SSH_MAGIC = b"openssh-key-v1\0"
_HEX_DER = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{38,}")


def _der_items(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """Tag and content range of the DER items that fill data[start:end], or None."""
    items = []
    while start < end:
        if end - start < 2:
            return None
        tag, size, start = data[start], data[start + 1], start + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or start + width > end:
                return None
            size, start = int.from_bytes(data[start : start + width], "big"), start + width
        if start + size > end:
            return None
        items.append((tag, start, start + size))
        if len(items) > _MOST_FIELDS:
            return None
        start += size
    return items


def der_size(data: bytes) -> int | None:
    """Bytes of the DER sequence that starts here, by its header, or None."""
    if len(data) < 6 or data[0] != 0x30:
        return None
    if data[1] < 0x80:
        return 2 + data[1]
    width = data[1] & 0x7F
    return 2 + width + int.from_bytes(data[2 : 2 + width], "big") if 1 <= width <= 4 else None


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one ASN.1 sequence laid out like a private or public key.

    A private key starts with a small version number and goes on with the
    key's numbers, an algorithm or an octet string; a public key holds an
    algorithm identifier and a bit string.
    """
    outer = _der_items(data, 0, len(data))
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _der_items(data, *outer[0][1:])
    if not inner or len(inner) < 2:
        return False
    tags = [tag for tag, _, _ in inner]
    if any(tag == 0x30 and _der_items(data, a, b) is None for tag, a, b in inner):
        return False
    if tags == [0x30, 0x03]:
        parts = _der_items(data, *inner[0][1:])
        return bool(parts) and parts[0][0] == 0x06
    version = inner[0]
    if version[0] != 0x02 or version[2] - version[1] != 1 or data[version[1]] > 3:
        return False
    return tags[1] in (0x30, 0x04) and len(tags) >= 3 or tags[1] == 0x04 or len(tags) >= 6 and set(tags[1:6]) == {0x02}


def ssh_key_sizes(data: bytes) -> list[int]:
    """Sizes at which an OpenSSH key that starts here may end, the likeliest first.

    A private key tells its size; one that is cut off takes all the data. A
    public key may end behind any of its length-prefixed fields.
    """

    def field_ends(at: int, most: int) -> list[int]:
        ends = []
        while len(ends) < most and at + 4 <= len(data):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
            if at > len(data):
                break
            ends.append(at)
        return ends

    if data[: len(_SSH_MAGIC)] == _SSH_MAGIC:
        head = field_ends(len(_SSH_MAGIC), 3)
        if len(head) < 3 or head[2] + 4 > len(data):
            return []
        keys = int.from_bytes(data[head[2] : head[2] + 4], "big")
        fields = field_ends(head[2] + 4, keys + 1)
        return [] if not 0 < keys < _MOST_FIELDS else [fields[-1] if len(fields) == keys + 1 else len(data)]
    ends = field_ends(0, _MOST_FIELDS)
    if not ends or ends[0] > 100 or not re.match(rb"(ssh-|ecdsa-sha2-|sk-)[a-z0-9@.-]+$", data[4 : ends[0]]):
        return []
    return ends[1:] + ends[:1]


def token_header_start(part: str) -> int | None:
    """Where in a token's first part a JSON object starts that names its algorithm and fills the rest.

    Text right before a token may look like base64, too. The part is decoded
    once for each of the four ways in which groups of characters can lie.
    """
    at = part.find("eyJ")
    if at < 0:
        return None
    decoded: dict[int, str] = {}
    read_object = json.JSONDecoder().raw_decode
    while at >= 0:
        shift = at % 4
        if shift not in decoded:
            decoded[shift] = _decoded(part[shift:].replace("-", "+").replace("_", "/")).decode("latin-1")
        try:
            header, end = read_object(decoded[shift], (at - shift) // 4 * 3)
        except (ValueError, RecursionError):
            end = -1
        if end == len(decoded[shift]) and isinstance(header.get("alg"), str):
            return at
        at = part.find("eyJ", at + 1)
    return None


def _decoded(text: str) -> bytes:
    text = text[: len(text) - (len(text) % 4 == 1)]
    return base64.b64decode(text + "=" * (-len(text) % 4))


class _Base64:
    """The bytes of unbroken base64 text from a place on, decoded only where they are read."""

    def __init__(self, text: str, start: int, size: int | None = None):
        self._text, self._start = text, start
        self._size = (len(text) - start) * 3 // 4 if size is None else size

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, key):
        first, last, _ = key.indices(self._size) if isinstance(key, slice) else (key, key + 1, 1)
        group = first // 3
        data = _decoded(self._text[self._start + 4 * group : self._start + 4 * -(-last // 3)])
        part = data[first - 3 * group : last - 3 * group]
        return part if isinstance(key, slice) else part[0]


def _characters(size: int) -> int:
    """Base64 characters, without padding, of so many bytes."""
    return -(-4 * size // 3)


def _place_behind(text: str, start: int, end: int, characters: int) -> int | None:
    """Where so many base64 characters from ``start`` on end, line breaks not counted."""
    for line in _LINE.finditer(text, start, end):
        if characters <= len(line[0]):
            return line.start() + characters
        characters -= len(line[0])
    return None


def _base64_keys(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, kind)`` of the base64 keys, without overlaps.

    Lines that follow one another are joined once; a key reads only its fields'
    lengths there until it is confirmed.
    """
    lines_end = key_end = seen = place = 0
    unbroken = ""
    for m in _BASE64.finditer(text):
        start, end, kind = m.start(), None, "ssh_key"
        if start >= lines_end:
            lines = _LINES.match(text, start)
            lines_end, unbroken, seen, place = lines.end(), _BREAK.sub("", lines[0]), start, 0
        place += len(_BREAK.sub("", text[seen:start]))
        seen = start
        if start < key_end:
            continue
        data = _Base64(unbroken, place)
        head = data[:12]
        if size := der_size(head):
            kind = "der_key"
            if size <= len(data) and is_der_key(_Base64(unbroken, place, size)):
                end = _place_behind(text, start, lines_end, _characters(size))
        elif head.startswith(_SSH_MAGIC[:12]) or head[4:].startswith((b"ssh-", b"ecdsa-", b"sk-")):
            is_private = data[: len(_SSH_MAGIC)] == _SSH_MAGIC
            for size in ssh_key_sizes(data):
                end = lines_end if size == len(data) else _place_behind(text, start, lines_end, _characters(size))
                # Only a private key's size is sure; a public key ends with its line.
                if is_private or end == lines_end or text[end] in "\r\n=":
                    break
                end = None
        if end:
            key_end = _PADDING.match(text, end).end()
            yield start, key_end, kind


def _tokens(text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, kind)`` of the signed tokens, without overlaps."""
    token_end = 0
    for m in _TOKEN.finditer(text):
        if m.start() >= token_end and (at := token_header_start(m[1])) is not None:
            token_end = m.end(2)
            yield m.start() + at, token_end, "jwt"


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start and then by kind."""
    text = text or ""
    spans = []
    lowered = text.lower()
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "eyJ" in text:
        spans += _tokens(text)
    spans += _base64_keys(text)
    for m in _HEX_DER.finditer(text):
        size = der_size(bytes.fromhex(m[0][:12]))
        if size and 2 * size <= len(m[0]) and is_der_key(bytes.fromhex(m[0][: 2 * size])):
            spans.append((m.start(), m.start() + 2 * size, "der_key"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def describe_spans(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in columns(batches, "doc_id", "text"):
        found = [find_secrets(text) for text in texts]
        counts = [[sum(s[2] == kind for s in spans) for spans in found] for kind in PLAIN_KINDS]
        plain = [sha256_hex(utf8(describe_spans([s for s in spans if s[2] in PLAIN_KINDS]))) for spans in found]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                *(pa.array(n, pa.int64()) for n in counts),
                pa.array(plain, pa.string()),
                pa.array([describe_spans(spans) for spans in found], pa.string()),
            ],
            names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
        )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Per row: counts of the plain kinds, their digest, and all spans as text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scan,
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
    )


def redact(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every secret, overlapping ones as one, replaced by the mask."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns with secrets in ``text`` masked.

    ``n_chars``, where the table has it, is counted again for changed texts.
    """

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            old = batch.column(at).to_pylist()
            new = [redact(text) for text in old]
            batch = batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))
            if (n := batch.schema.get_field_index("n_chars")) >= 0:
                counts = [
                    count if a is b else len(b)
                    for a, b, count in zip(old, new, batch.column(n).to_pylist())
                ]
                batch = batch.set_column(n, batch.schema.field(n), pa.array(counts, batch.schema.field(n).type))
            yield batch

    return docs.mapInArrow(masked, docs.schema)
