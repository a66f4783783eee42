"""Near-duplicate documents by bottom-k sketches and exact confirmation.

One hash function orders all word shingles; a document's sketch is its k
smallest hashes.  Inverted lists of the retained values propose pairs, the
sketch of the union estimates their similarity, and the full shingle sets
decide.  Documents with equal sets are one node throughout, so copies cost
nothing beyond the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.llm.components import components
from jamcurve.llm.hashing import mix, shingles
from jamcurve.llm.tables import free_memory, freeing, id_and_text, read_documents, stored, stored_by

#: Retained hashes.  A pair at 80 % similarity shares fewer than half of the union's sketch once in 100,000 times.
SKETCH = 32
#: Rounds in which each inverted list is compared with a single member.
STARS = 2
#: A value with more holders than this is counted by matrix products.
FEW = 32
#: Sets, and values in them, that one part of a long list holds at most on average.
PART_SETS, PART_VALUES = 2048, 1 << 21
#: Sets whose shared values are counted at a time.
ROWS = 512


@freeing
def shingle_sets(batches: Iterator[pa.RecordBatch], words: int, keep: int | None) -> Iterator[pa.RecordBatch]:
    """(doc_id, text, row_key) to (doc_id, row_key, node, n_shingles, values): the ``keep`` smallest hashes, or all."""
    for batch in batches:
        sets = [np.unique(hashes >> np.uint64(1)) for hashes in shingles(batch.column(1), words)]
        # Two sums over the set name it: equal sets are one node.
        nodes = [np.array([mix(s).sum(), mix(s ^ np.uint64(0x5BD1E995)).sum()], np.uint64).tobytes() if len(s) else None for s in sets]
        kept = [s[:keep] for s in sets]
        ends = np.cumsum([0, *map(len, kept)])
        values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*kept, np.zeros(0, np.uint64)]).astype(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(nodes, pa.binary()), pa.array(list(map(len, sets)), pa.int64()), values],
                                         ["doc_id", "row_key", "node", "n_shingles", "values"])


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A key that only rows with the same id and text share."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("\n"), F.coalesce(text_col, F.lit("")))))


def sets_of(docs: DataFrame, words: int, keep: int | None) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(partial(shingle_sets, words=words, keep=keep), f"doc_id {kind}, row_key binary, node binary, n_shingles long, values array<long>")


def shared_of_union(a: Column, b: Column) -> Column:
    """How many of the union's SKETCH smallest values both sketches hold."""
    return F.size(F.array_intersect(F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH), F.array_intersect(a, b)))


def wanted(n: Column, percent: int) -> Column:
    """Values that the sketches of a similar pair have in common at least: half a sketch, for small sets their exact share."""
    return F.least(F.lit(SKETCH // 2), F.ceil(n * percent / 100)).cast("int")


def similar(a: Column | str, b: Column | str, percent: int) -> Column:
    """Whether two full sets reach the similarity."""
    shared = F.size(F.array_intersect(a, b))
    return shared * 100 >= (F.size(a) + F.size(b) - shared) * percent


def confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity; ``a`` is in one pair at most, ``b`` in any number.

    ``full`` is bucketed by node: only the sets that ``a`` and ``b`` name leave their place.
    """
    one = pairs.join(full.select(F.col("node").alias("a"), F.col("values").alias("va")), "a")
    hubs = full.join(pairs.select(F.col("b").alias("node")).distinct(), "node")
    # A computed key has both sides dealt out anew, so that a b with very many partners can be split.
    two = hubs.select(F.concat("node", F.lit(b"")).alias("b"), F.col("values").alias("vb"))
    return one.join(two, "b").where(similar("va", "vb", percent)).select("a", "b")


def held_values(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """(value, row) of every value in the sets, ordered by value, then row; values are numbered from 0."""
    values = sets.flatten().to_numpy()
    order = np.argsort(values, kind="stable")
    row = np.repeat(np.arange(len(sets), dtype=np.int32), pc.list_value_length(sets).to_numpy())[order]
    values = values[order]
    return np.cumsum(np.diff(values, prepend=values[:1]) != 0, dtype=np.int32), row


def similar_sets(sets: pa.ListArray, percent: int) -> np.ndarray:
    """Which two of the sets reach the similarity: one row of packed bits for each set.

    Shared values are counted for ``ROWS`` sets at a time, so that only the bits grow with the square of their number.
    """
    n, sizes = len(sets), pc.list_value_length(sets).to_numpy().astype(np.int32)
    value, row = held_values(sets)
    common = np.bincount(value)[value] > FEW if len(value) else np.zeros(0, bool)
    # Pairs are counted one by one for values of few holders, by matrix products for the others.
    few, holder = value[~common], row[~common]
    value, row = value[common], row[common]
    column = np.cumsum(np.diff(value, prepend=value[:1]) != 0, dtype=np.int32)
    similar = np.zeros((n, (n + 7) // 8), np.uint8)
    for top in range(0, n, ROWS):
        shared = np.zeros((min(ROWS, n - top), n), np.int32)
        for step in range(1, FEW):
            same = np.flatnonzero(few[step:] == few[:-step])
            if not len(same):
                break
            for a, b in ((holder[same], holder[same + step]), (holder[same + step], holder[same])):
                here = (a >= top) & (a < top + ROWS)
                np.add.at(shared, (a[here] - top, b[here]), 1)
        for first in range(0, column[-1] + 1 if len(column) else 0, 512):
            a, b = np.searchsorted(column, [first, first + 512])
            held = np.zeros((n, 512), np.float32)
            held[row[a:b], column[a:b] - first] = 1
            shared += (held[top:top + ROWS] @ held.T).astype(np.int32)
        both = shared.astype(np.int64)
        similar[top:top + ROWS] = np.packbits(both * 100 >= (sizes[top:top + ROWS, None] + sizes - both) * percent, axis=1)
    return similar


def new_links(table: pa.Table, percent: int) -> pa.Table:
    """(a, b) for the graph of all similar sets of (node, root, every), at most one link for each node.

    Each node is linked to the first one that it can reach, unless both have the same root already.
    """
    similar = similar_sets(table["every"].combine_chunks(), percent)
    reached = np.full(len(similar), -1)
    for first in range(len(similar)):
        todo = [first] if reached[first] < 0 else []
        reached[todo] = first
        while todo:
            near = np.flatnonzero((reached < 0) & np.unpackbits(similar[todo.pop()], count=len(similar)).view(bool))
            reached[near] = first
            todo.extend(near)
    found = pa.table({"a": table["node"], "b": table["node"].take(pa.array(reached))})
    return found.filter(pc.not_equal(table["root"], table["root"].take(pa.array(reached))))


def compared(lists: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the nodes of each list (value, node, n, root) that holds several roots.

    The members of a long list are dealt into parts, and every two parts are
    compared in a task of their own.
    """
    parts = F.ceil(F.greatest(F.count("*") / PART_SETS, F.sum("n") / PART_VALUES)).cast("int")
    mixed = lists.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high"), parts.alias("parts")).where("low <> high")
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), part))
    dealt = lists.join(mixed.select("value", "parts"), "value").select("value", "node", "root", part.alias("part"), F.explode(others).alias("other"))
    every = dealt.join(full.withColumnRenamed("values", "every"), "node")

    def compare(group: pa.Table) -> pa.Table:
        found = new_links(group, percent)
        if len(group) > ROWS:
            free_memory()
        return found

    return every.groupBy("value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).applyInArrow(
        compare, "a binary, b binary").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, node, row_key) for every row of ``docs``.

    Documents whose sets of word shingles have a Jaccard similarity of
    ``percent`` or more are linked; component_id is the smallest id reachable
    over links, kept whether it is the row's own.  Rows with equal sets belong
    together whatever their ids; a row without words stands alone.  Null ids
    count as larger than any other.
    """
    docs = id_and_text(docs, id_col, text_col).withColumn("row_key", row_key())
    rows = stored(sets_of(docs, words, SKETCH), "sketches")
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("values").alias("values")), "nodes")

    # Of two sketches with w values in common, the prefixes of size - w + 1 rarest values meet.
    lists = nodes.select("node", "n", F.explode("values").alias("value"))
    held = lists.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    common = lists.join(held, "value").groupBy("node").agg(
        F.first("n").alias("n"), F.sum("holders").alias("reach"), F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("shared"))
    size = F.least("n", F.lit(SKETCH)).cast("int")
    left = size - wanted(F.col("n"), percent) + 1 - (size - F.size("shared"))  # values of one holder come first
    lists = stored(common.where(left > 0).withColumn("prefix", F.slice("shared.value", F.lit(1), left)).join(nodes.select("node", "values"), "node"), "lists")
    # Values with the same holders propose the same pairs: the smallest stands for all, so two texts meet once or a few times.
    distinct = stored(lists.select("node", F.explode("prefix").alias("value")).groupBy("value").agg(
        F.count("*").alias("holders"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who")).where("holders > 1").groupBy("holders", "who").agg(
        F.min("value").alias("value")).select("value"), "values")
    entries = lists.select("node", "n", "reach", "values", F.explode("prefix").alias("value")).join(distinct, "value")

    def alike(a: str, b: str) -> Column:
        """Lengths allow the similarity and the estimate does not rule it out."""
        n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
        return ((F.least(n, m) * 100 >= F.greatest(n, m) * percent)
                & (shared_of_union(F.col(f"{a}.values"), F.col(f"{b}.values")) >= wanted(F.least(n, m), percent)))

    # Full sets of the nodes that may have a partner.
    chosen = stored(lists.select("node").join(nodes, "node").select(F.struct("doc_id").alias("id"), "node"), "candidates")
    # In a struct, null ids are equal; rows that lie together by id need no second shuffle to drop repeated ones.
    texts = docs.select(F.struct("doc_id").alias("id"), "text").join(chosen, "id", "left_semi").distinct()
    sets = sets_of(texts.select("id.doc_id", "text", F.lit(None).cast("binary").alias("row_key")), words, None)
    full = stored_by(sets.select("node", "values").join(chosen, "node", "left_semi").dropDuplicates(["node"]), "node", "shingles")

    # First every list is compared with one member, which links most groups at a cost linear in their size: the best
    # connected one, then others at random.
    links, placed = None, entries.withColumn("root", F.col("node"))
    for turn in range(STARS):
        best = F.col("reach") if turn == 0 else F.xxhash64("node", F.lit(turn))
        hubs = placed.groupBy("value").agg(F.max(F.struct(best.alias("best"), "node", "n", "values", "root")).alias("hub")).select("value", "hub.*")
        stars = placed.alias("x").join(hubs.alias("y"), "value").where("x.root <> y.root").where(alike("x", "y")).groupBy(F.col("x.node").alias("a")).agg(
            F.max(F.struct(shared_of_union(F.col("x.values"), F.col("y.values")), "y.node")).node.alias("b"))  # the likeliest member for each node
        new = confirmed(stars, full, percent)
        links = stored(new if links is None else links.union(new), "links")
        placed = entries.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))

    # What the stars left apart is compared within each list.
    roots = components(links.union(compared(placed.select("value", "node", "n", "root"), full, percent)))

    found = nodes.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    least = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = found.join(least, "root").select("node", "component_id")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "row_key", "node", "n_shingles").join(labels, "node", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"), "node", "row_key")


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id."""
    found = near_duplicates(docs, words, percent, id_col, text_col).where("kept")
    alone = found.where("node is null").select("row_key")
    chosen = found.where("node is not null").groupBy("doc_id", "node").agg(F.min("row_key").alias("row_key")).select("row_key").union(alone).distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("row"), row_key(id_col, text_col).alias("row_key"))
    return keyed.join(chosen, "row_key").dropDuplicates(["row_key"]).select("row.*")


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, similarity of 85 % or more."""
    return near_duplicates(read_documents(spark, data_dir), words=3, percent=85).drop("node", "row_key")
