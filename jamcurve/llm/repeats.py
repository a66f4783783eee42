"""Removal of passages that occur more than once, by sorted suffixes.

Every byte start is a suffix, and a passage of ``span`` bytes is repeated if two
suffixes agree that far.  Sorting all suffixes of a corpus at once would take
many times its size, so the work is divided:

1. Documents are packed into blocks of about a megabyte.
2. Anchors (the least hash of each window) show which starts can have a twin
   at all; all others are done with.
3. Cover samples: the remaining starts at the positions of a difference cover
   are ranked by a long stretch of text.  Any two positions reach a sample
   pair within one cover period, so equal long stretches are found wherever
   they lie, and all but the first copy of a long tie need no further sorting.
4. The suffixes that are left are dealt into buckets, and one bucket at a time
   is sorted and neighbours compared.

Suffixes are represented by 64-bit hashes of the stretch compared.  A block
sends each value once, so a passage that a third of all documents share adds
one entry per block to its bucket.

Words can be counted besides bytes; suffixes of a second kind then start at each
word, and both kinds go through the same steps together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from jamcurve.llm.hashing import BYTE_VALUES, Prefix, portions, text_bytes
from jamcurve.llm.tables import freeing, id_and_text, in_short_batches, read_documents, stored, stored_by

RUNS = ArrayType(LongType())


def difference_cover(r: int) -> tuple[int, np.ndarray]:
    """A period v and residues such that any two positions reach residues of the set by one common step below v.

    The residues' gaps follow the construction of Colbourn and Ling: 6r + 4 of
    24r^2 + 36r + 13 positions.
    """
    gaps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.cumsum([0, *gaps])


PERIOD, COVER = difference_cover(2)


def window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    def minima(part: np.ndarray) -> np.ndarray:
        done = 1
        while done < width:  # two shorter stretches that touch or overlap give a longer one
            step = min(done, width - done)
            part = np.minimum(part[:-step], part[step:])
            done += step
        return part

    # Parts that fit the processor's cache.
    return np.concatenate([minima(x[at:at + (1 << 15) + width - 1]) for at in range(0, len(x) - width + 1, 1 << 15)])


def to_runs(mask: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values, alternating."""
    return np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))


def from_runs(runs: np.ndarray, n: int) -> np.ndarray:
    steps = np.zeros(n + 1, np.int8)
    steps[runs[0::2]] += 1
    steps[runs[1::2]] -= 1
    return np.cumsum(steps[:-1], dtype=np.int8).astype(bool)


class Block:
    """One block's text with the positions whose stretch of ``span`` bytes lies within a document."""

    def __init__(self, rows: pa.Array, text_at: int, span: int):
        self.span = span
        self.data, self.bounds = self.text, self.text_bounds = text_bytes(pc.struct_field(rows, [text_at]))
        self.prefix = Prefix(self.data)
        #: How many bytes of its document follow each position, itself included.
        self.rest = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.data))

    @cached_property
    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the anchor of each start changes, and the anchor from there on.

        A start's anchor is the first least hash among the half-span stretches
        within its span, so equal spans have equal anchors.
        """
        gram = self.span // 2
        if len(self.data) < self.span:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        keys = self.prefix.of_all(gram)
        keys &= np.uint64(0xFFFFFFFF00000000)
        keys |= np.arange(len(keys), dtype=np.uint64)
        least = (window_minima(keys, self.span - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        least[self.rest[:len(least)] < self.span] = -1
        changes = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        return changes, least[changes]

    def anchor_names(self, state: tuple) -> tuple[np.ndarray, np.ndarray]:
        _, anchors = self.anchors
        at = np.unique(anchors[anchors >= 0])
        return at, self.prefix.of(at, at + self.span // 2)

    def sample_names(self, state: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Cover samples whose whole period of starts may be repeated, by the text that decides them all."""
        maybe = from_runs(state[0], len(self.data))
        at = (np.arange(0, len(self.data), PERIOD)[:, None] + COVER).ravel()
        at = at[at < len(self.data) - PERIOD]
        long = self.span + PERIOD - 1
        at = at[(self.rest[at] >= long) & maybe[at] & maybe[at + PERIOD - 1]]
        return at, self.prefix.of(at, at + long)

    def suffix_names(self, state: tuple) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(from_runs(state[1], len(self.data)))
        return at, self.prefix.of(at, at + self.span)

    def after_anchors(self, state: tuple, at: np.ndarray, twin: np.ndarray, first: np.ndarray) -> tuple:
        """State: starts that may have a twin."""
        changes, anchors = self.anchors
        shared = np.zeros(len(self.data) + 1, bool)
        shared[at] = twin
        lengths = np.diff(changes, append=max(0, len(self.data) - self.span + 1)) if len(changes) else changes
        maybe = np.repeat(shared[anchors] & (anchors >= 0), lengths)
        return to_runs(maybe), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def after_samples(self, state: tuple, at: np.ndarray, twin: np.ndarray, first: np.ndarray) -> tuple:
        """State: starts that may have a twin, those of them still to be sorted, those known to have one."""
        def covered(at: np.ndarray) -> np.ndarray:
            steps = np.zeros(len(self.data) + PERIOD + 1, np.int32)
            steps[at] += 1
            steps[at + PERIOD] -= 1
            return np.cumsum(steps[:len(self.data)], dtype=np.int32) > 0

        left = from_runs(state[0], len(self.data)) & ~covered(at[twin & ~first])
        return state[0], to_runs(left), to_runs(covered(at[twin]))

    def removed(self, state: tuple, at: np.ndarray, twin: np.ndarray) -> np.ndarray:
        """Which bytes lie in a repeated span."""
        starts = from_runs(state[2], len(self.data))
        starts[at[twin]] = True
        begins, ends = self.in_bytes(np.flatnonzero(starts))
        steps = np.bincount(begins, minlength=len(self.text) + 1) - np.bincount(ends, minlength=len(self.text) + 1)
        return np.cumsum(steps[:len(self.text)]) > 0

    def in_bytes(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the spans from these positions start and end in the text."""
        return at, at + self.span


class WordBlock(Block):
    """A block whose positions are words, runs of characters other than space and U+0009 to U+000D."""

    def __init__(self, whole: Block, span: int):
        self.span = span
        self.text, self.text_bounds = whole.text, whole.text_bounds
        inside = np.concatenate([[False], (self.text != 32) & ((self.text < 9) | (self.text > 13)), [False]])
        edge = np.zeros(len(self.text) + 1, bool)
        edge[self.text_bounds] = True
        self.data = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
        self.ends = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:])) + 1
        self.bounds = np.searchsorted(self.data, self.text_bounds)
        self.letters = whole.prefix
        self.prefix = self
        self.rest = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(len(self.data))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the text from one word up to another."""
        return self.letters.of(self.data[starts], self.ends[ends - 1])

    def of_all(self, width: int) -> np.ndarray:
        at = np.arange(len(self.data) - width + 1)
        return self.of(at, at + width)

    def in_bytes(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.data[at], self.ends[at + self.span - 1]


def in_blocks(docs: DataFrame, text_at: int) -> DataFrame:
    """(block, rows): whole rows of ``docs`` in arrays of about a megabyte of text.

    Kept as files bucketed by block, so that joining what other tasks find out
    about a block moves only the findings, never the text.
    """
    schema = StructType([StructField("block", LongType()), StructField("rows", ArrayType(docs.schema))])

    @freeing
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for portion in portions(batch.column(text_at), 1 << 20):
                rows = batch.slice(at, len(portion)).to_struct_array()
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.ListArray.from_arrays([0, len(rows)], rows)], ["block", "rows"])
                block, at = block + 1, at + len(portion)

    return stored_by(in_short_batches(docs).mapInArrow(pack, schema), "block", "blocks")


def in_buckets(names: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names in ascending order, the index of each name in them, and where each bucket's names start."""
    distinct, index = np.unique(names, return_inverse=True)
    limits = (np.arange(1, buckets, dtype=np.float64) * (2.0 ** 64 / buckets)).astype(np.uint64)
    return distinct, index, np.concatenate([[0], np.searchsorted(distinct, limits), [len(distinct)]])


def each_name(names: Callable, kinds: list[Block], states: list) -> tuple[list[np.ndarray], np.ndarray]:
    """The positions of each kind that are named, and all their names on end; those of two kinds differ."""
    found = [names(kind, state) for kind, state in zip(kinds, states)]
    return [at for at, _ in found], np.concatenate([values ^ np.uint64(i) * BYTE_VALUES[0] for i, (_, values) in enumerate(found)])


def ranked(blocks: DataFrame, state: DataFrame | None, names: Callable, read: Callable) -> DataFrame:
    """Blocks with their state and, by bucket, how each of their names ranks among equal ones of all blocks.

    A rank is 0 if no other block has the name, 1 in the first block that has it, else 2.
    """
    spark = blocks.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = blocks.join(state, "block") if state is not None else blocks.withColumn("state", F.lit(None).cast(ArrayType(RUNS)))

    @freeing
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, kinds, now in each_block(batches, read):
            distinct, _, at = in_buckets(each_name(names, kinds, now)[1], buckets)
            own = [(i, distinct[a:b].tobytes()) for i, (a, b) in enumerate(zip(at[:-1], at[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in own], pa.int32()), pa.array([number] * len(own), pa.int64()), pa.array([x for _, x in own], pa.binary())],
                                             ["bucket", "block", "names"])

    def rank(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        parts = [np.frombuffer(x, np.uint64) for x in table["names"].to_pylist()]
        every = np.concatenate(parts)
        order = np.argsort(every, kind="stable")  # equal names stay in the order of their blocks
        same = every[order[1:]] == every[order[:-1]]
        ranks = np.zeros(len(every), np.uint8)
        ranks[order[1:][same]] = 2
        ranks[order[:-1][same & (ranks[order[:-1]] == 0)]] = 1
        ends = np.cumsum([0, *map(len, parts)])
        return pa.table({"block": table["block"], "bucket": table["bucket"], "ranks": pa.array([ranks[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())})

    found = held.mapInArrow(emit, "bucket int, block long, names binary").groupBy("bucket").applyInArrow(rank, "block long, bucket int, ranks binary")
    return held.join(found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "ranks"))).ranks.alias("ranks")), "block", "left")


def each_block(batches: Iterator[pa.RecordBatch], read: Callable) -> Iterator[tuple]:
    """Number of each block, its text by kind of position, and the state of each kind."""
    for batch in batches:
        for i in range(batch.num_rows):
            kinds = read(batch.column("rows")[i].values)
            runs = [np.array(x, np.int64) for x in batch.column("state")[i].as_py() or []]
            yield batch.column("block")[i].as_py(), kinds, [runs[3 * k:3 * k + 3] for k in range(len(kinds))]


def each_ranked(batches: Iterator[pa.RecordBatch], names: Callable, read: Callable) -> Iterator[tuple]:
    """Number and rows of each block and, for each kind, its text, its state, the positions named, whether each has a twin, and whether it is the first of its sort."""
    for batch in batches:
        for i in range(batch.num_rows):
            one = batch.slice(i, 1)
            number, kinds, states = next(each_block([one], read))
            at, values = each_name(names, kinds, states)
            distinct, index, _ = in_buckets(values, 1)
            ranks = np.frombuffer(b"".join(one.column("ranks")[0].as_py() or []), np.uint8)
            again = np.ones(len(values), bool)
            again[np.unique(index, return_index=True)[1]] = False
            twin = (ranks[index] > 0) | (np.bincount(index, minlength=len(distinct))[index] > 1)
            ends = np.cumsum([len(x) for x in at])[:-1]
            yield number, one.column("rows")[0].values, list(zip(kinds, states, at, np.split(twin, ends), np.split(~again & (ranks[index] < 2), ends)))


def stepped(table: DataFrame, names: Callable, step: Callable, read: Callable) -> DataFrame:
    """(block, state) after the ranks are taken in; three arrays of the state belong to each kind."""
    @freeing
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, _, found in each_ranked(batches, names, read):
            state = [x.tolist() for one in found for x in step(*one)]
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([state], pa.list_(pa.list_(pa.int64())))], ["block", "state"])

    return stored(table.mapInArrow(take, StructType([StructField("block", LongType()), StructField("state", ArrayType(RUNS))])), "passages")


def without_repeats(docs: DataFrame, span: int = 400, text_col: str = "text", words: int | None = None) -> DataFrame:
    """``docs`` with more columns: ``kept`` (binary), ``removed`` (array of start, end in bytes) and ``kept_text``.

    Removed is every byte of a UTF-8 text covered by a string of ``span`` bytes
    that also starts anywhere else, in the same or another document, and with
    ``words`` also by that many successive words that do, however short; kept is
    the rest, null and empty texts giving an empty one, and ``kept_text`` the
    same without characters of which a part is missing.  All copies of a
    passage go, also those of whole documents.  With ``words``, two further
    columns, ``span_kept`` and ``span_removed``, tell what ``span`` alone would
    leave and remove.  Columns of these names are replaced.
    """
    new = ["kept", "removed", "kept_text", *(["span_kept", "span_removed"] if words else [])]
    docs = docs.drop(*new)
    text_at = docs.columns.index(text_col)
    blocks = in_blocks(docs, text_at)

    def read(rows: pa.Array) -> list[Block]:
        whole = Block(rows, text_at, span)
        return [whole, WordBlock(whole, words)] if words else [whole]

    state = stepped(ranked(blocks, None, Block.anchor_names, read), Block.anchor_names, Block.after_anchors, read)
    state = stepped(ranked(blocks, state, Block.sample_names, read), Block.sample_names, Block.after_samples, read)

    def parted(block: Block, gone: np.ndarray) -> list[pa.Array]:
        texts, spans = [], []
        for a, b in zip(block.bounds[:-1], block.bounds[1:]):
            texts.append(block.data[a:b][~gone[a:b]].tobytes())
            runs = to_runs(gone[a:b])
            spans.append([{"start": x, "end": y} for x, y in zip(runs[0::2].tolist(), runs[1::2].tolist())])
        return [pa.array(texts, pa.binary()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]

    @freeing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows, found in each_ranked(batches, Block.suffix_names, read):
            block = found[0][0]
            gone = [kind.removed(state, at, twin) for kind, state, at, twin, _ in found]
            kept, removed = parted(block, np.logical_or.reduce(gone))
            text = pa.array([x.decode(errors="ignore") for x in kept.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.flatten(), kept, removed, text, *(parted(block, gone[0]) if words else [])], [*rows.type.names, *new])

    spans = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
    types = [BinaryType(), spans, StringType(), BinaryType(), spans]
    last = ranked(blocks, state, Block.suffix_names, read)
    return last.mapInArrow(cut, StructType([*docs.schema.fields, *(StructField(c, t) for c, t in zip(new, types))]))


def cut_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What passages of 400 bytes that occur elsewhere make up of every document, and its text without repeated passages.

    Counts and digest are those of the 400 bytes alone; ``text`` is also
    without shorter passages of over 50 words that occur elsewhere.
    """
    left = without_repeats(id_and_text(read_documents(spark, data_dir)), words=51)
    return left.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                       (F.octet_length("text") - F.octet_length("span_kept")).cast("long").alias("n_removed"),
                       F.size("span_removed").cast("long").alias("n_spans"), F.sha2("span_kept", 256).alias("kept_sha256"), F.col("kept_text").alias("text"))
