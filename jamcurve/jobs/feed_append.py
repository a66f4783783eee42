"""Append landed feed documents to the historical jam table, once each.

Rows land in the jam table's layout, partitioned by the UTC date of their
publication (``year/month/day``).  A ledger of appended document ids makes a
rerun skip documents already handled, and every batch is checked against the
(publication, jam) keys already stored in the partitions it touches, so a
document fetched again under a new id adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve import schemas
from jamcurve.jobs import store
from jamcurve.session import fresh_dir

LEDGER_SCHEMA = "doc_id long"


def append_feed(spark: SparkSession, docs: DataFrame, to_rows, jams_path: str, ledger_path: str,
                follow_up: Callable[[DataFrame], None] | None = None) -> int:
    """Append the rows of documents not yet in the ledger; return the number of days touched.

    ``to_rows`` turns documents into jam-table rows (one per publication and
    jam).  The rows are written once to the shared folder and read from there;
    only the partitions of the days they touch are read to skip stored keys.
    ``follow_up`` gets the rows once they are stored and before their documents
    count as done, so after a stop it is called with them again.
    """
    seen = store.read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    fresh = docs.join(seen, "doc_id", "left_anti")
    staged = fresh_dir(spark, "feed-rows")
    to_rows(fresh).select(*schemas.JAMS.fieldNames()).write.parquet(staged)
    rows = spark.read.schema(schemas.JAMS).parquet(staged)
    days = [(r["year"], r["month"], r["day"]) for r in rows.select("year", "month", "day").distinct().collect()]
    if days:
        touched = F.lit(False)
        for y, m, d in days:
            touched = touched | ((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
        existing = (store.read_or_empty(spark, jams_path, schemas.JAMS).where(touched)
                    .select("year", "month", "day", "pub_utc_date", "jam_uuid"))
        new_rows = rows.join(existing, ["year", "month", "day", "pub_utc_date", "jam_uuid"], "left_anti")
        new_rows.write.mode("append").partitionBy("year", "month", "day").parquet(jams_path)
        if follow_up:
            follow_up(rows)
    fresh.select("doc_id").distinct().write.mode("append").parquet(ledger_path)
    return len(days)
