"""Which load partitions of the jam table hold publications of which days.

Rows can land any time after their publication, so a period alone does not tell
which load dates to read.  The index keeps the publication dates found in each
load partition.  It is kept in the shared work folder and brought up to date
when it is asked: only partitions that are new or changed are looked at.
"""

from __future__ import annotations

import datetime as dt
from zlib import crc32

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from jamcurve import schemas
from jamcurve.functions import timefn as tf
from jamcurve.jobs import store
from jamcurve.session import work_root

SCHEMA = "load_date date, changed long, event_date date"


def load_partitions(spark: SparkSession, path: str) -> dict[dt.date, int]:
    """Load dates of a table laid out as ``year=/month=/day=`` and when each folder last changed; empty for other layouts."""
    fs, pattern = store._fs(spark, f"{path}/year=*/month=*/day=*")
    found = {}
    for status in fs.globStatus(pattern) or []:
        year, month, day = (int(part.split("=")[1]) for part in status.getPath().toString().rsplit("/", 3)[1:])
        found[dt.date(year, month, day)] = status.getModificationTime()
    return found


def load_dates_with(spark: SparkSession, path: str, days: list[dt.date]) -> list[dt.date] | None:
    """Load dates whose partition holds publications of any of the UTC ``days``; None if the table has no such partitions."""
    partitions = load_partitions(spark, path)
    if not partitions:
        return None
    index_path = f"{work_root(spark)}/load-index-{crc32(path.encode()):08x}"
    now = spark.createDataFrame(list(partitions.items()), "load_date date, changed long")
    missing = now.join(store.read_or_empty(spark, index_path, SCHEMA), ["load_date", "changed"], "left_anti").collect()
    if missing:
        load_date = F.make_date("year", "month", "day")
        rows = spark.read.schema(schemas.JAMS).parquet(path).where(load_date.isin(*(r.load_date for r in missing)))
        seen = rows.select(load_date.alias("load_date"), tf.utc_date("pub_utc_date").alias("event_date")).distinct()
        # A partition without rows is known too, with no event date.
        spark.createDataFrame(missing).join(seen, "load_date", "left").select("load_date", "changed", "event_date").coalesce(1).write.mode("append").parquet(index_path)
    index = store.read_or_empty(spark, index_path, SCHEMA).where(F.col("event_date").isin(*days))
    return sorted(r.load_date for r in index.join(now, ["load_date", "changed"], "left_semi").select("load_date").distinct().collect())
