"""Packing of documents into training sequences of a fixed number of tokens.

Each partition packs its pieces best-fit and is done with the nearly full
sequences; the others go on as items and meet those of other partitions in as
many tasks as they need, until one task holds the rest or merging gains nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from jamcurve.llm.bpe import encoding
from jamcurve.llm.hashing import portions
from jamcurve.llm.tables import freeing, id_and_text, read_documents, stored

CAPACITY = 2048
#: Sequences with less free space than this share of the capacity are full.
SPARE = 1 / 512
#: Items that one task packs at a time.
ITEMS = 500_000


def token_pieces(docs: DataFrame, ranks: str, end: int = 0, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, tokens): each document's token ids with ``end`` behind them.

    Longer documents are cut into pieces of ``capacity`` tokens, of which the
    first may be shorter.  Tokens are little-endian unsigned 32-bit numbers; a
    null or empty text has only the end token.
    """
    docs = id_and_text(docs, id_col, text_col)

    @freeing
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode_to_numpy
        for batch in batches:
            done = 0
            for portion in portions(batch.column(1)):
                rows, index = [], []
                for i, text in enumerate(portion.to_pylist(), done):
                    ids = np.append(encode(text, disallowed_special=()), end).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    rows += [(k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
                    index += [i] * (len(cuts) - 1)
                done += len(portion)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(index, pa.int32())), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                                                 ["doc_id", "piece", "start", "length", "tokens"])

    return docs.mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, tokens binary")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that has room."""
    out = np.empty(len(sizes), np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free space
    some = 0  # a bit for each free space that a bin has
    made = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if room := some >> size:
            space = size + (room & -room).bit_length() - 1
            bin_ = free[space].pop()
            if not free[space]:
                some &= ~(1 << space)
        else:
            space, bin_, made = capacity, made, made + 1
        out[i] = bin_
        free[space - size].append(bin_)
        some |= 1 << (space - size)
    return out


def packed(items: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """``items`` with sequence_id and offset: its sequence, and how many tokens lie before it there.

    Lengths are 1 to ``capacity``.  All columns of ``items`` travel with it,
    so leave out what is not needed.
    """
    length_at = items.columns.index(length_col)
    schema = StructType([StructField("sequence_id", LongType()), StructField("size", LongType()), StructField("items", ArrayType(items.schema))])

    def once(level: int):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, n = [], 0
            name = (level << 56) + (TaskContext.get().partitionId() << 32)
            for batch in batches:
                held.append(batch)
                n += batch.num_rows
                if n >= ITEMS:
                    yield from bins(held, name)
                    name, held, n = name + n, [], 0
            if n:
                yield from bins(held, name)

        return pack

    def bins(batches: list[pa.RecordBatch], name: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        sizes = table["size"].to_numpy()
        to = best_fit(sizes, capacity)
        order = np.argsort(to, kind="stable")
        lists = table["items"].combine_chunks().take(pa.array(order))
        lengths = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        starts = np.searchsorted(to[order], np.arange(to.max() + 2))
        merged = pa.ListArray.from_arrays(pa.array(lengths[starts], pa.int32()), lists.flatten())
        out = pa.RecordBatch.from_arrays([pa.array(name + np.arange(len(merged))), pa.array(np.bincount(to, sizes).astype(np.int64)), merged], ["sequence_id", "size", "items"])
        for at in range(0, len(out), 2000):
            yield out.slice(at, 2000)

    @freeing
    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("items")
            rows = lists.flatten()
            counts = lists.value_lengths().to_numpy()
            lengths = rows.field(length_at).to_numpy()
            before = np.cumsum(lengths) - lengths
            first = np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(np.repeat(batch.column("sequence_id").to_numpy(), counts)), pa.array(before - before[first])],
                                             [*rows.type.names, "sequence_id", "offset"])

    full = capacity - int(capacity * SPARE)
    single = items.select(F.lit(0).cast("long").alias("sequence_id"), F.col(length_col).cast("long").alias("size"), F.array(F.struct(*[items[c] for c in items.columns])).alias("items"))
    level, done, tasks, left = 0, [], int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")), None
    while True:
        now = stored(single.mapInArrow(freeing(once(level)), schema), "sequences")
        rest = now.where(F.col("size") < full)
        before, left = left, rest.count()
        if (level and tasks == 1) or left < 2 or (before is not None and left > 0.999 * before and left > ITEMS):
            done.append(now)
            break
        done.append(now.where(F.col("size") >= full))
        level, tasks = level + 1, -(-left // ITEMS)
        single = rest.repartition(tasks)
    every = done[0]
    for more in done[1:]:
        every = every.union(more)
    return every.mapInArrow(flat, StructType([*items.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())]))


def pack_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids.

    ``tokenizers`` is the folder of the vocabulary, by default the one that
    TOKENIZER_DIR names.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = token_pieces(read_documents(spark, data_dir), ranks)
    return packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))
