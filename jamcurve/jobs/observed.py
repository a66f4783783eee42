"""Upsert of the authority's slowness report into a stored current table.

The current table holds one row per (obs_date, slot) with the value of the
latest revision and the set of revision instants seen.  Every upsert writes a
new committed version (``v=<name>``) computed from the newest committed version
and the incoming revisions, so readers always see a complete table, a rerun of
the same revisions changes nothing, and an older revision arriving later never
replaces a newer one.  No version is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.jobs import store

CURRENT_SCHEMA = ("obs_date date, slot string, km double, published_at timestamp, "
                  "revisions array<timestamp>")


def upsert_observed(spark: SparkSession, current_path: str, revisions: DataFrame) -> str:
    """Merge ``revisions`` (obs_date, slot, km, published_at) into the current table.

    Returns the path of the new committed version.
    """
    incoming = revisions.select("obs_date", "slot", "km", "published_at",
                                F.array("published_at").alias("revisions"))
    previous = store.latest_version_path(spark, current_path)
    if previous is not None:
        incoming = incoming.unionByName(spark.read.schema(CURRENT_SCHEMA).parquet(previous))
    merged = (incoming.groupBy("obs_date", "slot")
              .agg(F.max(F.struct("published_at", "km")).alias("l"),
                   F.array_distinct(F.flatten(F.collect_list("revisions"))).alias("revisions"))
              .select("obs_date", "slot", "l.km", "l.published_at", "revisions"))
    return store.write_version(merged, current_path)


def read_current(spark: SparkSession, current_path: str) -> DataFrame:
    """The current value per (obs_date, slot) with its number of revisions."""
    path = store.latest_version_path(spark, current_path)
    if path is None:
        return spark.createDataFrame([], CURRENT_SCHEMA).drop("revisions") \
            .withColumn("n_revisions", F.lit(0))
    cur = spark.read.schema(CURRENT_SCHEMA).parquet(path)
    return cur.select("obs_date", "slot", "km", "published_at",
                      F.size("revisions").cast("int").alias("n_revisions"))
