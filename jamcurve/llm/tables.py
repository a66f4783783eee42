"""Reading documents and keeping intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.session import fresh_dir


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table below ``data_dir`` as stored."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def in_short_batches(docs: DataFrame) -> DataFrame:
    """``docs``, after lowering the rows that the session hands to Python at a time: texts are long."""
    conf, key = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf.set(key, min(int(conf.get(key)), 1000) if int(conf.get(key)) > 0 else 1000)
    return docs


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, a null text being empty; other columns are not read."""
    docs = in_short_batches(docs)
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def free_memory() -> None:
    """Return unused memory of this process to the system, numpy's as well as Arrow's."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def freeing(work: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """``work`` on a partition's batches, which frees its memory at the end.

    Spark keeps Python workers for later tasks; several idle ones would
    otherwise each hold what their largest task took.
    """
    @wraps(work)
    def run(*args, **named) -> Iterator[pa.RecordBatch]:
        yield from work(*args, **named)
        free_memory()

    return run


def stored(df: DataFrame, purpose: str, files: int | None = None) -> DataFrame:
    """Write ``df`` to the shared folder, small tables in few ``files``, and read it back.

    Cuts the lineage and computes ``df`` once however often the result is
    used; any executor can read the files again after another one is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    (df.coalesce(files) if files else df).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """As ``stored``, in files bucketed by ``key``: joins on it then leave these rows where they are."""
    spark = df.sparkSession
    name = f"{purpose}_{uuid4().hex}"
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key)
     .option("path", fresh_dir(spark, purpose)).option("compression", "zstd").saveAsTable(name))
    table = spark.table(name)  # knows its files from here on, so the catalog entry can go
    spark.sql(f"DROP TABLE {name}")
    return table
