"""Find secrets in texts and confirm keys and tokens by their structure.

Assignments to password-like names, cloud access ids and long hex strings are
found by their form.  Base64 and hex strings count as keys only if they decode
to a private key: DER whose nested lengths fit exactly, the OpenSSH format with
its length-prefixed fields, or a file that holds such a key between BEGIN and END
lines.  Dotted strings count as signed tokens only if
their first part decodes to a JSON header that names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .arrays import row_slices
from .store import folded, unfolded

KINDS = ("assign", "access", "hex", "key", "token")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
ANY_HEX = re.compile(r"[0-9A-Fa-f]{16,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_.-])(e[yw][A-Za-z0-9_-]{9,})\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
ARMOURED = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)-----END [A-Z ]*PRIVATE KEY-----")
#: Keys encrypted line by line name their cipher in headers; what they hold can't be parsed.
HEADED = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+Proc-Type: 4,ENCRYPTED\s+DEK-Info: [^\n]+\s+([A-Za-z0-9+/=\s]+)-----END [A-Z ]*PRIVATE KEY-----")
ESCAPE = re.compile(r"(?<!\\)\\++(?:u00([0-7][0-9A-Fa-f])|([nrt])|(?=/))")     # as JSON writes line breaks, "=" and "/"
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
#: Base64 as tools wrap it, in lines of 60 to 80 letters.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/]{60,80}\r?\n[ \t]*)+(?:[A-Za-z0-9+/]{1,80}={0,2})?")
PASSWORD_BASED = b"\x2a\x86\x48\x86\xf7\x0d\x01\x05"      # identifiers of encryption by a password start so
OPENSSH = b"openssh-key-v1\0"


class Span(NamedTuple):
    start: int
    end: int
    kind: str


def der_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) pairs that fill ``data`` exactly, or None."""
    values, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + size > len(data):
            return None
        values.append((tag, data[at:at + size]))
        at += size
    return values


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a PKCS#1, PKCS#8 (encrypted or not), SEC 1 or OpenSSH private key."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):                     # cipher, key derivation and its options
            size = int.from_bytes(data[at:at + 4], "big")
            at += 4 + size
        return at + 4 < len(data)
    outer = der_values(data) if data[:1] == b"\x30" else None
    inner = der_values(outer[0][1]) if outer and len(outer) == 1 else None
    if inner and [tag for tag, _ in inner] == [0x30, 0x04]:      # an encrypted key and how it is encrypted
        return inner[0][1][2:].startswith(PASSWORD_BASED)
    if not inner or inner[0][0] != 0x02 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner[1:]]
    return (tags[:2] == [0x30, 0x04] and bool(der_values(inner[1][1]))   # algorithm, then the wrapped key
            or len(tags) >= 8 and set(tags[:8]) == {0x02}                # RSA: eight numbers follow the version
            or tags[:1] == [0x04] and len(inner[0][1]) == 1 and inner[0][1] == b"\x01")


def decoded(text: str) -> bytes:
    """Bytes of base64 text in either alphabet; empty if it is none."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def armoured_keys(text: str) -> list[re.Match]:
    """The private keys between BEGIN and END lines, also as a JSON string writes them."""
    if "-----BEGIN" not in text:
        return []
    plain = lambda m: chr(int(m[1], 16)) if m[1] else " " if m[2] else ""
    return [m for m in ARMOURED.finditer(text) if is_private_key(decoded(ESCAPE.sub(plain, m[1])))] + [
        m for m in HEADED.finditer(text) if len(decoded(m[1])) >= 64]


def wrapped_keys(text: str) -> list[tuple[int, int]]:
    """Where base64 that runs over several lines holds a private key; a word may follow on the next line."""
    found = []
    for m in WRAPPED.finditer(text):
        ends = m.end(), m.start() + len(m[0][:m[0].rfind("\n")].rstrip())
        found += [(m.start(), end) for end in ends if holds_private_key(decoded(text[m.start():end]))][:1]
    return found


def holds_private_key(data: bytes) -> bool:
    """Whether bytes are a private key or a text file with an armoured one."""
    return is_private_key(data) or b"-----BEGIN" in data and bool(armoured_keys(data.decode("latin-1")))


def names_algorithm(header: str) -> bool:
    try:
        value = json.loads(decoded(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) and isinstance(value.get("alg"), str)


def find_secrets(text: str) -> list[Span]:
    """All spans in code points, by start and then by kind as listed in ``KINDS``."""
    spans = []
    if "=" in text or ":" in text:
        spans += [Span(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [Span(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    lower = [m.span() for m in HEX.finditer(text)]
    spans += [Span(*at, "hex") for at in lower]
    spans += [Span(a, b, "key") for a, b in {*lower, *(m.span() for m in ANY_HEX.finditer(text))}
              if (b - a) % 2 == 0 and holds_private_key(bytes.fromhex(text[a:b]))]
    if "ey" in text or "ew" in text:
        spans += [Span(*m.span(), "token") for m in SIGNED.finditer(text) if names_algorithm(m[1])]
    armoured = armoured_keys(text)
    whole = [m.span() for m in armoured]
    whole += [(a, b) for a, b in wrapped_keys(text) if not any(lo <= a < hi for lo, hi in whole)]
    spans += [Span(*at, "key") for at in whole]
    for m in ENCODED.finditer(text):
        inside = any(lo <= m.start() < hi for lo, hi in whole)
        if not inside and holds_private_key(decoded(m[0])):
            spans.append(Span(*m.span(), "key"))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redacted(text: str, spans: list[Span], mark: str) -> str:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    out, at = [], 0
    for span in spans:
        if span.start >= at:
            out += [text[at:span.start], mark]
        at = max(at, span.end)
    return "".join(out) + text[at:]


SPANS_TYPE = "array<struct<start: bigint, end: bigint, kind: string>>"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def scan_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Each document row with ``spans`` of its secrets and ``mark`` in their place.

    Next to ``text``, which has the marks, and ``rest``, a struct of the other
    columns, come ``spans``.

    Spans count code points, the end exclusive.  A NULL text has no spans and
    stays NULL.  Rows are judged one by one: a NULL or repeated ``doc_id``
    changes nothing, and an empty table gives an empty table.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in row_slices(whole)):
            texts = batch.column("text").to_pylist()
            found = [find_secrets(t or "") for t in texts]
            clean = [redacted(t, s, mark) if s else t for t, s in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(clean, pa.string()), batch.column("rest"),
                 pa.array([[s._asdict() for s in x] for x in found], SPANS)], names=["text", "rest", "spans"])

    rows = folded(documents)
    return rows.mapInArrow(scan, rows.withColumn("spans", F.expr(f"cast(array() AS {SPANS_TYPE})")).schema)


def redact_documents(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """All documents and columns, with ``mark`` for every secret; ``n_chars`` follows the text."""
    return unfolded(scan_secrets(documents, mark), documents, n_chars=F.length("text").cast("long"))
