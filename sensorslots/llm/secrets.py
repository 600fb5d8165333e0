"""Secrets in texts, confirmed by the structure of what they encode.

Assignments, access-key ids and long hexadecimal strings are found by their
form.  Long base64 or hexadecimal runs are also decoded, and are reported when
the bytes parse as a private key (nested tag-length-value fields that fill
their parents exactly, or the header of an SSH key) or as a signed token
whose header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorslots.llm.codepoints import values

#: Kinds in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
MIN_ASSIGNED = 6
#: Every other find lies inside a run of these characters.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE64 = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")
LONG_HEX = re.compile(r"[0-9A-Fa-f]{64,}")
#: Parts begin where their run of characters does and give none back, so a long run is read once.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{8,}+)\.([A-Za-z0-9_-]{2,}+)\.([A-Za-z0-9_-]{16,})")

#: Line ends, also written out as in quoted strings, and the backslashes that quoting puts before slashes.
BREAK = re.compile(r"\s+|\\+(?:[nrt]|(?=[/\s]))")
#: Keys written over several lines between their usual marks.
ARMOURED = re.compile(r"-----BEGIN [A-Z ]+-----((?:[A-Za-z0-9+/=\s]++|\\++[nrt/\s])++)-----END [A-Z ]+-----")

SPAN = "struct<kind:string,start:int,end:int>"


def fills_nested_lengths(data: bytes, depth: int = 0) -> bool:
    """Whether ``data`` is a row of tag-length-value fields that end where it ends."""
    at, fields = 0, 0
    while at < len(data):
        if at + 2 > len(data) or depth > 12:
            return False
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return False
            size = int.from_bytes(data[at : at + more], "big")
            at += more
        if at + size > len(data) or (tag & 0x20 and not fills_nested_lengths(data[at : at + size], depth + 1)):
            return False
        at += size
        fields += 1
    return fields > 0


def _field_end(data: bytes, at: int) -> int:
    """Where the field at ``at`` ends; its lengths are known to be right."""
    size = data[at + 1]
    if not size & 0x80:
        return at + 2 + size
    head = at + 2 + (size & 0x7F)
    return head + int.from_bytes(data[at + 2 : head], "big")


def is_der_key(data: bytes) -> bool:
    """One sequence over all bytes, laid out as a private key.

    Plain keys begin with a version number, 0 or 1.  Encrypted ones hold an algorithm and
    then a string of bytes.  Public keys and certificates do neither.
    """
    if len(data) < 40 or data[0] != 0x30 or not fills_nested_lengths(data) or _field_end(data, 0) != len(data):
        return False
    first = 2 + (data[1] & 0x7F if data[1] & 0x80 else 0)
    if data[first] == 0x30:
        second = _field_end(data, first)
        return second < len(data) and data[second] == 0x04
    return data[first : first + 2] == b"\x02\x01" and data[first + 2] <= 1


def is_ssh_key(data: bytes) -> bool:
    """The header of private keys; public ones begin with the length of their type's name."""
    return data.startswith(b"openssh-key-v1\0")


def _unbase64(text: str) -> bytes:
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(header: str, payload: str) -> bool:
    """Whether the header is a JSON object that names its algorithm, and the payload is JSON."""
    try:
        head, body = json.loads(_unbase64(header)), json.loads(_unbase64(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def _confirmed(run: str) -> Iterator[tuple[str, int, int]]:
    for m in LONG_HEX.finditer(run):
        data = bytes.fromhex(m[0][: len(m[0]) // 2 * 2])
        for kind, test in (("der_key", is_der_key), ("ssh_key", is_ssh_key)):
            if test(data):
                yield kind, *m.span()
    for m in BASE64.finditer(run):
        data = _unbase64(m[0])
        for kind, test in (("der_key", is_der_key), ("ssh_key", is_ssh_key)):
            if test(data):
                yield kind, *m.span()
    at = 0
    while m := SIGNED.search(run, at):
        at = m.end(1)  # the token may begin with the next part
        if is_signed_token(m[1], m[2]):
            yield "signed_token", *m.span()
            at = m.end()


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, by start, then kind; positions count characters."""
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    for run in RUN.finditer(text):
        part = run[0]
        spans = [("access", *m.span()) for m in ACCESS.finditer(part)]
        spans += [("hex", *m.span()) for m in HEX.finditer(part)]
        if len(part) >= 40:
            spans += _confirmed(part)
        found += [(kind, run.start() + a, run.start() + b) for kind, a, b in spans]
    for m in ARMOURED.finditer(text):
        data = _unbase64(BREAK.sub("", m[1]))
        found += [(kind, *m.span()) for kind, test in (("der_key", is_der_key), ("ssh_key", is_ssh_key)) if test(data)]
    return sorted(set(found), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a column ``into`` that lists the secrets of each whole text.

    A text that is null or empty has none.  A column that already has the name
    ``into`` is replaced.
    """

    def scan(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in values(texts)]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.withColumn(into, F.arrow_udf(scan, f"array<{SPAN}>")(F.col(text_col)))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; overlapping finds are masked once.

    Null and empty texts stay as they are, and so do all rows and other columns.
    """

    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for text in values(texts):
            parts, at = [], 0
            for _, start, end in secret_spans(text):
                if end > at:
                    parts += [text[at:start], mask] if start >= at else []
                    at = end
            out.append("".join(parts) + text[at:] if parts else text)
        return pa.array(out, pa.string())

    return docs.withColumn(text_col, F.arrow_udf(clean, "string")(F.col(text_col)))
