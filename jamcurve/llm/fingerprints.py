"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.
Since the threshold does not depend on the text, sketches of parts can be
united into the sketch of the whole, and the share of one sketch found in
another estimates containment even between a paragraph and a book.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from jamcurve.llm.hashing import shingles

#: Words of a shingle, and the share of the hash range that is kept.
SHINGLE_WORDS = 5
FRACTION = 0.25


def threshold(fraction: float) -> int:
    """The greatest hash that a sketch keeps."""
    return int(min(fraction, 1.0) * 0xFFFFFFFF)


def sketch(texts: pa.Array, words: int = SHINGLE_WORDS, fraction: float = FRACTION) -> list[str]:
    """The sketch of each text: its distinct kept hashes in ascending order, base64 of 4 bytes each.

    A text without a hash below the threshold keeps its smallest one, so that
    only a text without words has an empty sketch.  That hash tells equal short
    texts from different ones, but not whether a longer text contains them.
    """
    limit = np.uint32(threshold(fraction))
    out = []
    for hashes in shingles(texts, words):
        own = (hashes >> np.uint64(32)).astype(np.uint32)
        kept = np.unique(own[own <= limit])
        if len(own) and not len(kept):
            kept = own.min(keepdims=True)
        out.append(base64.b64encode(kept.astype(">u4").tobytes()).decode())
    return out


def unpack(fingerprint: str | None) -> np.ndarray:
    """The hashes that a fingerprint holds."""
    return np.frombuffer(base64.b64decode(fingerprint or ""), ">u4")


def fingerprint(text: Column | str, words: int = SHINGLE_WORDS, fraction: float = FRACTION) -> Column:
    """Fingerprint of a text column; equal texts have equal fingerprints.

    Null, empty and blank texts have the empty fingerprint ''.
    """
    @F.arrow_udf(StringType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(sketch(texts, words, fraction), pa.string())

    return of(text)


@F.arrow_udf(DoubleType())
def containment(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated share of the smaller document's shingles that the other one holds too, 0 to 1.

    Two empty fingerprints are alike (1), an empty one is unlike any other (0).
    """
    out = np.empty(len(a))
    for i, (x, y) in enumerate(zip(a.to_pylist(), b.to_pylist())):
        if x == y or not (x or y):
            out[i] = 1.0
        elif not x or not y:
            out[i] = 0.0
        else:
            p, q = unpack(x), unpack(y)
            out[i] = len(np.intersect1d(p, q, assume_unique=True)) / min(len(p), len(q))
    return pa.array(out)


def merged(prints: DataFrame, by: list[str], column: str = "fingerprint", fraction: float = FRACTION) -> DataFrame:
    """One fingerprint per group: that of all its documents together.

    Hashes above the threshold, which very short texts keep, count only in a
    group that has no others; then the smallest stays.

    The hashes are made distinct by an aggregation on (group, hash), so a large
    group is reduced in many tasks before its hashes meet.
    """
    @F.arrow_udf("array<long>")
    def hashes(values: pa.Array) -> pa.Array:
        return pa.array([unpack(x).astype(np.int64) for x in values.to_pylist()], pa.list_(pa.int64()))

    @F.arrow_udf(StringType())
    def packed(values: pa.Array) -> pa.Array:
        return pa.array([base64.b64encode(np.array(x, ">u4").tobytes()).decode() for x in values.to_pylist()])

    each = prints.select(*by, F.explode_outer(hashes(column)).alias("hash")).distinct()
    sets = each.groupBy(*by).agg(F.collect_list(F.when(F.col("hash") <= threshold(fraction), F.col("hash"))).alias("kept"), F.min("hash").alias("least"))
    return sets.select(*by, packed(F.when(F.size("kept") > 0, F.sort_array("kept")).otherwise(F.array_compact(F.array("least")))).alias(column))
