"""Secret scans: pattern matches, and encoded keys and tokens confirmed by their structure.

Besides assignments, access key ids and long hex strings, every base64 or hex
candidate is decoded and parsed: a private key must have consistent nested
lengths, a signed token a JSON header that names its algorithm.  Long random
words that decode to nothing of the kind are not reported.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import struct
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from jamcurve.llm.tables import id_and_text, read_documents

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())]))

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: What stands between the lines of a key: plain or escaped line ends, indentation, quote and comment marks.
GAP = r"""(?:[\s"'>#*,]|\\+(?:[nrt]|(?![\\nrt]))|(?<=\s)\+(?=\s))+"""
#: Encoded data: lines of one width as in key files, or one unbroken run.  The letter of an escape before it is no part of it.
ENCODED = re.compile(rf"[A-Za-z0-9+/_-](?<!\\[nrt])(?:(?<![_-])[A-Za-z0-9+/]{{59,79}}{GAP}(?:[A-Za-z0-9+/]{{60,80}}{GAP})*[A-Za-z0-9+/_-]+={{0,2}}|[A-Za-z0-9+/_-]{{23,}}={{0,2}})")
LINE = re.compile(rf"{GAP}|([A-Za-z0-9+/_-]+)")
#: The first bytes of a private key, with the length stated there if there is one.
BEGINNING = re.compile(rb"0(?:([\x00-\x7f])|\x81(.)|\x82(..)|\x83(...)|\x84(....))\x02\x01[\x00\x01]|openssh-key-v1\x00", re.S)
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{12,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
#: A text without any of these has no secret; checked by a linear-time matcher first.
HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{14}|[0-9a-f]{16}|[A-Za-z0-9+/_-]{24}|[A-Za-z0-9_-]{12}\.[A-Za-z0-9_-]+\."


def decoded(text: str) -> bytes:
    """The bytes of a base64 text in either alphabet, with or without padding; empty if it isn't one."""
    text = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text[:len(text) - (len(text) % 4 == 1)] + "=" * (-len(text) % 4 % 3), validate=True)
    except (binascii.Error, ValueError):
        return b""


def element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the contents of the DER element at ``at``; None if it does not fit into data."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or start + width > len(data):
            return None
        size, start = int.from_bytes(data[start:start + width], "big"), start + width
        if size < 0x80:
            return None
    return (tag, start, start + size) if start + size <= len(data) else None


def key_size(data: bytes) -> int:
    """How many leading bytes are a private key, 0 if they are none.

    Known are the plain RSA and EC structures, their PKCS #8 envelope and the
    OpenSSH format.
    """
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at = len(magic)
        for field in range(6):  # cipher, key derivation, its options, number of keys, public key, private keys
            if at + 4 > len(data):
                return 0
            size = struct.unpack_from(">I", data, at)[0]
            at += 4 + (0 if field == 3 else size)
        return at if at <= len(data) else 0
    outer = element(data, 0)
    if not outer or outer[0] != 0x30:
        return 0
    parts, at = [], outer[1]
    while at < outer[2] and (part := element(data, at)):
        parts.append(part)
        at = part[2]
    tags = [p[0] for p in parts]
    if at != outer[2] or not parts or tags[0] != 0x02 or parts[0][2] - parts[0][1] != 1 or data[parts[0][1]] > 1:
        return 0
    return outer[2] if tags[1:] == [0x02] * 8 or tags[1:3] in ([0x30, 0x04], [0x04, 0xA0], [0x04, 0xA1]) or tags[1:] == [0x04] else 0


def private_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every private key, in base64 on one or more lines or in hex on one."""
    for run in ENCODED.finditer(text):
        lines = [m.span(1) for m in LINE.finditer(text, *run.span()) if m[1]]
        joined_lines = "".join(text[a:b] for a, b in lines)
        offsets = [0, *accumulate(b - a for a, b in lines)]
        done = 0
        for (start, end), at in zip(lines, offsets):
            if at < done:
                continue
            if head := BEGINNING.match(decoded(joined_lines[at:at + 20])):
                shown = 2 * (int.from_bytes(head[head.lastindex], "big") + 9) if head.lastindex else len(joined_lines)
                if size := key_size(decoded(joined_lines[at:at + shown])):
                    done = at - (-size * 4 // 3)
                    last = bisect_left(offsets, done) - 1
                    stop = lines[last][0] + done - offsets[last]
                    yield start, stop + len(re.match("=*", text[stop:stop + 2])[0])
            elif re.fullmatch("(?:[0-9a-f]{2}|[0-9A-F]{2})+", text[start:end]) and (size := key_size(bytes.fromhex(text[start:end]))):
                yield start, start + 2 * size


def is_signed_header(text: str) -> bool:
    """Whether text is base64 of a JSON object that names a signature algorithm."""
    try:
        header = json.loads(decoded(text))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of one text in code points, end exclusive, by start and kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 16]
    found += [("private_key", *span) for span in private_keys(text)]
    found += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if is_signed_header(m[0].partition(".")[0])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(text: Column | str) -> Column:
    """Array of (kind, start, end) for a text column; empty for null and empty texts."""
    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        hints = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
        return pa.array([[dict(zip(("kind", "start", "end"), x)) for x in secrets(t.as_py())] if hint else [] for t, hint in zip(texts, hints)],
                        pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return spans(text)


def masked(text: Column | str, mask: str = "<removed>") -> Column:
    """The text with every secret replaced by ``mask``, overlapping ones by a single one; null stays null."""
    @F.arrow_udf(StringType())
    def clean(texts: pa.Array) -> pa.Array:
        hints = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
        out = texts.to_pylist()
        for i, hint in enumerate(hints):
            if hint and (found := secrets(out[i])):
                parts, at = [], 0
                for _, start, end in found:
                    if start >= at:
                        parts += [out[i][at:start], mask]
                    at = max(at, end)
                out[i] = "".join(parts) + out[i][at:]
        return pa.array(out, pa.string())

    return clean(text)


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern matches and all spans."""
    found = id_and_text(read_documents(spark, data_dir)).select("doc_id", secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    matched = F.filter("found", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(matched), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
