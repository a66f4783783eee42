"""Stored tables on the shared file system (any Hadoop file system), written without deleting.

Jobs never remove or overwrite files they did not create in the same run.
Instead every write lands in a new, uniquely named folder and readers pick
the newest complete one:

* a versioned table is a folder of ``v=<name>`` versions, each a complete
  table committed with a ``_SUCCESS`` marker (``write_version``,
  ``latest_version_path``);
* a table stored by day is a folder of ``<day>/v=<name>`` versions, each with a
  ``_SUCCESS`` marker of its own that is set once the whole write is complete
  (``add_days``, ``read_days``);
* a batch log is a folder of ``stream=<id>/batch_id=<n>/attempt=<name>``
  outputs; a batch that already has a committed attempt is not written again
  (``write_batch_once``), so a replayed micro-batch adds nothing.  A stream
  keeps its id as long as its checkpoint; one with a new checkpoint counts its
  batches from 0 again, in a folder of its own.

Version names start with the write time in nanoseconds, so they sort in
write order; old versions stay until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names (after ``prefix``) of the sub-folders ``<prefix><name>`` of ``path``, sorted."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            names.append(name[len(prefix):])
    return sorted(names)


def new_version_name(tag: str = "") -> str:
    """A unique name that sorts after every earlier one (``tag`` sorts first)."""
    return f"{tag}{time.time_ns():019d}-{uuid.uuid4().hex[:8]}"


def latest_version_path(spark: SparkSession, path: str) -> str | None:
    """The newest committed ``v=<name>`` version of a versioned table, or None."""
    for name in reversed(subfolders(spark, path, "v=")):
        if committed(spark, f"{path}/v={name}"):
            return f"{path}/v={name}"
    return None


def write_version(df: DataFrame, path: str, tag: str = "") -> str:
    """Write ``df`` as a new version of the versioned table at ``path``; return its folder."""
    target = f"{path.rstrip('/')}/v={new_version_name(tag)}"
    df.write.parquet(target)
    return target


def write_batch_once(spark: SparkSession, df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch's rows under its stream and ``batch_id`` unless an attempt of it is committed.

    To be called from the stream's ``foreachBatch`` function, where Spark tells the stream's id.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    folder = f"{path.rstrip('/')}/stream={stream}/batch_id={batch_id}"
    if any(committed(spark, f"{folder}/attempt={a}") for a in subfolders(spark, folder, "attempt=")):
        return
    df.write.parquet(f"{folder}/attempt={new_version_name()}")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet data below ``path`` with ``schema``; empty when nothing was written yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def add_days(df: DataFrame, path: str, by: str, days: list[dt.date], in_time_order: bool = False) -> None:
    """Add ``df`` as a new version of each of the ``days`` that its date column ``by`` holds.

    A day without rows gets an empty version.  Readers see a day's version once
    everything is written.  The rows of a day are brought together first, unless
    ``df`` is dealt out ``in_time_order``.
    """
    spark, name = df.sparkSession, new_version_name()
    placed = df if in_time_order else df.hint("rebalance", by)
    placed.withColumn("v", F.lit(name)).write.mode("append").partitionBy(by, "v").parquet(path)
    for day in days:
        fs, marker = _fs(spark, f"{path}/{by}={day}/v={name}/_SUCCESS")
        fs.create(marker).close()


def day_range(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """All days from ``first`` to ``last``."""
    first, last = (dt.date.fromisoformat(str(d)) for d in (first, last))
    return [first + dt.timedelta(n) for n in range((last - first).days + 1)]


def read_days(spark: SparkSession, path: str, by: str, schema: str | T.StructType, days: list[dt.date] | None = None, newest: bool = False) -> DataFrame:
    """All stored versions of the ``days`` (None: of every day), or only the newest of each.

    ``schema`` names the columns in front of ``by`` and ``v``.  Folders of
    other days are not listed.
    """
    fs, pattern = _fs(spark, f"{path}/{by}={'*' if days is None else '{' + ','.join(map(str, days)) + '}'}/v=*/_SUCCESS")
    found = sorted(str(status.getPath().getParent()) for status in fs.globStatus(pattern) or [])
    if newest:
        found = list({version.rsplit("/", 1)[0]: version for version in found}.values())
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else T.StructType(list(schema))
    fields.add(by, "date").add("v", "string")
    return spark.read.schema(fields).option("basePath", path).parquet(*found) if found else spark.createDataFrame([], fields)
