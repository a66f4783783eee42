"""Byte-level BPE encoding that encodes each distinct word of the corpus once.

The split pattern cuts texts into pre-tokens, which repeat a great deal.  A
block of documents keeps its pre-tokens as positions in a list of its distinct
words; these lists meet in buckets by word, where every word is encoded once
for the whole corpus; the ids go back to the blocks and take the words' places.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from jamcurve.llm.hashing import portions
from jamcurve.llm.tables import id_and_text, read_documents, stored_by

#: How texts are split before encoding: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a block; its distinct words and their ids are held in memory at once.
BLOCK = 16 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file and their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@cache
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes on end in the order of ids, and where each token's start."""
    tokens = {i: t for t, i in read_ranks(path).items()}
    every = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(every), np.uint8), np.cumsum([0, *map(len, every)])


def gathered(values: np.ndarray, at: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The stretches ``values[at[i]:at[i + 1]]`` for all i of ``index``, on end."""
    sizes = at[index + 1] - at[index]
    ends = np.cumsum(sizes)
    return values[np.repeat(at[index] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to blocks: ids, pre-tokens per document, each pre-token's place in the distinct words, the words."""
    find = regex.compile(PATTERN).findall
    number = TaskContext.get().partitionId() << 32
    ids, codes, places, size = [], [], defaultdict(count().__next__), 0

    def block() -> pa.RecordBatch:
        every = np.concatenate([*codes, np.zeros(0, np.uint32)])
        order = np.argsort(-np.bincount(every, minlength=len(places)), kind="stable")  # frequent words first: small numbers compress well
        new = np.empty(len(order), np.uint32)
        new[order] = np.arange(len(order), dtype=np.uint32)
        words = pa.array(list(places), pa.string()).take(pa.array(order))
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type)), pa.array([[len(c) for c in codes]], pa.list_(pa.int32())),
             pa.array([new[every].tobytes()], pa.binary()), pa.ListArray.from_arrays([0, len(words)], words)], ["block", "ids", "sizes", "places", "words"])

    for batch in batches:
        at = 0
        for portion in portions(batch.column(1)):
            for text in portion.to_pylist():
                found = find(text)
                codes.append(np.fromiter(map(places.__getitem__, found), np.uint32, len(found)))
            ids.append(batch.column(0).slice(at, len(portion)))
            at += len(portion)
            size += portion.nbytes
            if size >= BLOCK:
                yield block()
                ids, codes, places, size, number = [], [], defaultdict(count().__next__), 0, number + 1
    if ids:
        yield block()


def bucket_of(words: list[str], buckets: int) -> np.ndarray:
    return np.fromiter((crc32(w.encode()) for w in words), np.uint32, len(words)) % buckets


def encoded(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, tokens): the token ids of every row's text, as little-endian unsigned 32-bit numbers.

    ``ranks`` is the path of a rank file that all executors can read.  Null and
    empty texts have no tokens; repeated rows are encoded like any other.
    """
    docs = id_and_text(docs, id_col, text_col)
    kind = docs.schema["doc_id"].dataType.simpleString()
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = np.uint16 if max(read_ranks(ranks).values()) < 1 << 16 else np.uint32  # of ids on their way back to the blocks
    blocks = stored_by(docs.mapInArrow(split, f"block long, ids array<{kind}>, sizes array<int>, places binary, words array<string>"), "block", "words")

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = batch.column("words")[i].values
                bucket = bucket_of(words.to_pylist(), buckets)
                order = np.argsort(bucket, kind="stable")
                at = np.searchsorted(bucket[order], np.arange(buckets + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), pa.array([batch.column("block")[i].as_py()] * buckets),
                                                  pa.ListArray.from_arrays(pa.array(at), words.take(pa.array(order)))], ["bucket", "block", "words"]).filter(pa.array(np.diff(at) > 0))

    def encode(table: pa.Table) -> pa.Table:
        """Ids of each block's words in this bucket, and how many ids each word has."""
        lists = table["words"].combine_chunks()
        words = lists.flatten().dictionary_encode()
        tokens = [encoding(ranks).encode_ordinary(w) for w in words.dictionary.to_pylist()]
        at = np.cumsum([0, *map(len, tokens)])
        flat = np.array([t for own in tokens for t in own], width)
        index = words.indices.to_numpy()
        ends = np.cumsum([0, *(len(x) for x in lists)])
        own = [index[a:b] for a, b in zip(ends[:-1], ends[1:])]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "tokens": pa.array([gathered(flat, at, x).tobytes() for x in own], pa.binary()),
                         "sizes": pa.array([np.diff(at)[x].astype(np.uint32).tobytes() for x in own], pa.binary())})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = batch.column("found")[i].as_py() or []
                flat = np.frombuffer(b"".join(x["tokens"] for x in found), width)
                order = np.argsort(bucket_of(batch.column("words")[i].as_py(), buckets), kind="stable")
                at = np.concatenate([[0], np.cumsum(np.frombuffer(b"".join(x["sizes"] for x in found), np.uint32), dtype=np.int64)])
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                index = place[np.frombuffer(batch.column("places")[i].as_py(), np.uint32)]
                ends = np.cumsum([0, *batch.column("sizes")[i].as_py()])
                ids = batch.column("ids")[i].values
                for a in range(0, len(ids), 1000):
                    own = [gathered(flat, at, index[x:y]).astype("<u4").tobytes() for x, y in zip(ends[a:a + 1000], ends[a + 1:a + 1001])]
                    yield pa.RecordBatch.from_arrays([ids.slice(a, 1000), pa.array(own, pa.binary())], ["doc_id", "tokens"])

    found = (blocks.select("block", "words").mapInArrow(deal, "bucket int, block long, words array<string>").groupBy("bucket")
             .applyInArrow(encode, "block long, bucket int, tokens binary, sizes binary"))
    by_block = found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "tokens", "sizes"))).alias("found"))
    return blocks.join(by_block, "block", "left").mapInArrow(join, f"doc_id {kind}, tokens binary")


def decoded(tokens: Column | str, ranks: str) -> Column:
    """The bytes that a column of token ids stands for; null stays null."""
    @F.arrow_udf(BinaryType())
    def of(column: pa.Array) -> pa.Array:
        values, at = token_bytes(ranks)
        return pa.array([x if x is None else gathered(values, at, np.frombuffer(x, "<u4").astype(np.int64)).tobytes() for x in column.to_pylist()], pa.binary())

    return of(tokens)


def encode_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``tokenizers`` is the folder of the rank file, by default the one that
    TOKENIZER_DIR names.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoded(read_documents(spark, data_dir), ranks).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(decoded("tokens", ranks), 256).alias("decoded_sha256"))
