"""What each text filter removes in every order of the filters.

Documents stream in file by file.  For each distinct text a ledger keeps who
has its smallest id so far; when a smaller id arrives, the ledger takes back
what it had counted for the earlier holder.  Sums over the ledger are, at any
time, the numbers of documents by the set of filters that they fail, and every
order of the filters can be told from those.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamcurve.jobs import store
from jamcurve.llm.tables import in_short_batches
from jamcurve.session import fresh_dir
from jamcurve.sources.tables import table_path
from jamcurve.streaming.recorder import stream_path

#: A: too few words.  B: few different words.  C: many capitals.  D: symbols of markup.  E: the text of a smaller id.
FILTERS = "ABCDE"
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
#: Micro-batches that the files are dealt into: a run that fails goes on behind the last one finished.
BATCHES = 4
LAST_ID = 2**63 - 1
LEDGER = "text_key binary, doc_id long, part string, fails int, good int, toxic int, again boolean, change long"


def failures(text: bytes, characters: int) -> int:
    """One bit for each of the filters A to D that a text fails."""
    words = text.split()  # at space and U+0009 to U+000D
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, CAPITALS))) > 10 * characters) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def judged(docs: DataFrame) -> DataFrame:
    """(doc_id, part, text_key, fails) for each document; a null text is empty, a null part too, a null id the largest."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            raw = texts.cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([hashlib.blake2b(t, digest_size=16).digest() for t in raw], pa.binary()),
                 pa.array(map(failures, raw, pc.utf8_length(texts).to_pylist()), pa.int32())], ["doc_id", "part", "text_key", "fails"])

    empty = F.lit("")
    narrow = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.coalesce("lang", empty), F.coalesce("text", empty))
    return narrow.mapInArrow(judge, "doc_id long, part string, text_key binary, fails int")


def changes(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger's new entries for newly judged ``rows``.

    Every row counts once, as holder of its text's smallest id or as ``again``.
    Of the ledger only the texts that ``rows`` have too are changed.  Copies
    are added up before they meet, so a text has at most one row for each
    part, labels and side, however often it occurs.
    """
    what = ["text_key", "part", "fails", "good", "toxic"]
    new = rows.groupBy(*what, "doc_id").agg(F.count("*").alias("n")).groupBy(*what).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first")).select(
        *what, "first.doc_id", F.col("first.n").alias("holders"), "n", F.lit(True).alias("new"))
    held = ledger.where("not again and change > 0").select(*what, "doc_id", F.col("change").alias("holders"), F.lit(0).cast("long").alias("n"), F.lit(False).alias("new"))
    text = Window.partitionBy("text_key")
    met = new.union(held).withColumns({"least": F.min("doc_id").over(text), "before": F.min(F.when(~F.col("new"), F.col("doc_id"))).over(text)})
    holds = F.when(F.col("doc_id") == F.col("least"), F.col("holders")).otherwise(0)
    undone = F.when((F.col("doc_id") == F.col("before")) & (F.col("doc_id") > F.col("least")), F.col("holders")).otherwise(0)
    first, again = F.when(F.col("new"), holds).otherwise(-undone), F.when(F.col("new"), F.col("n") - holds).otherwise(undone)
    entries = F.array(F.struct(F.lit(False).alias("again"), first.alias("change")), F.struct(F.lit(True).alias("again"), again.alias("change")))
    return met.select("*", F.explode(entries).alias("e")).where("e.change <> 0").select("text_key", "doc_id", "part", "fails", "good", "toxic", "e.again", "e.change")


def follow(spark: SparkSession, documents: str, labels: DataFrame, ledger: str, checkpoint: str, files: int) -> None:
    """Take all files below ``documents`` that the ledger does not know yet into it, ``files`` at a time.

    One write adds all entries of a micro-batch.  A batch repeated after a
    failure looks at the batches before it only, so it writes the same entries
    or, where they are there already, none.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))))

    def add(docs: DataFrame, batch: int) -> None:
        marked = judged(docs).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
        before = store.read_or_empty(spark, ledger, f"{LEDGER}, batch_id long").where(F.col("batch_id") < batch)
        store.write_batch_once(spark, changes(marked, before), ledger, batch)

    schema = spark.read.parquet(documents).select("doc_id", "lang", "text").schema
    stream = in_short_batches(spark.readStream.schema(schema).option("maxFilesPerTrigger", files).parquet(stream_path(spark, documents)))
    stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def audited(counts: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from (part, fails, good, toxic, n).

    ``fails`` has a bit for each filter.  kept: left after the step; removed:
    by it; redundant: would be, had an earlier step not; unique_fails: fail
    nothing else; good_lost and toxic_lost: removed with that label; shapley:
    removed by the filter over all orders.
    """
    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    bits = F.transform(F.split("filter_order", ""), lambda c: F.pow(F.lit(2), F.ascii(c) - ord("A")).cast("int"))
    steps = counts.select("*", F.explode(orders).alias("filter_order")).withColumn("bits", bits).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    own = F.get("bits", F.col("step") - 1)
    earlier = F.aggregate(F.slice("bits", F.lit(1), F.col("step") - 1), F.lit(0), lambda a, b: a.bitwiseOR(b)).bitwiseAND(F.col("fails")) != 0
    fails = own.bitwiseAND(F.col("fails")) != 0
    n = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    removed = fails & ~earlier
    table = steps.groupBy("part", "filter_order", "step").agg(
        n(~fails & ~earlier).alias("kept"), n(removed).alias("removed"), n(fails & earlier).alias("redundant"), n(F.col("fails") == own).alias("unique_fails"),
        n(removed & (F.col("good") == 1)).alias("good_lost"), n(removed & (F.col("toxic") == 1)).alias("toxic_lost"))
    return table.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))))


def audit_documents(spark: SparkSession, data_dir: str, batches: int = BATCHES) -> DataFrame:
    """The audit of all documents below ``data_dir``, by language; an empty table gives no rows."""
    documents, ledger = table_path(data_dir, "documents"), fresh_dir(spark, "filter-ledger")
    files = len(spark.read.parquet(documents).inputFiles())
    follow(spark, documents, spark.read.parquet(table_path(data_dir, "labels")), ledger, fresh_dir(spark, "filter-checkpoint"), max(1, -(-files // batches)))
    fails = F.col("fails") + F.when(F.col("again"), 16).otherwise(0)
    counts = store.read_or_empty(spark, ledger, LEDGER).groupBy("part", fails.alias("fails"), "good", "toxic").agg(F.sum("change").alias("n")).where("n > 0")
    return audited(counts)
