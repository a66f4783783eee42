"""Cleaning of jam observations: severity/city filter, alias mapping, dedup.

The clean rows are the jams with severity 3, 4 or 5, city exactly
'São Paulo' (composed Unicode, byte-equal) and a street that the alias file
lists byte for byte.  Each clean row is mapped to a readable street name
through every alias line of its street, then the observations are reduced to
one per (local instant, geometry) by the loader's order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcurve.domain import SAO_PAULO, SEVERE_LEVELS
from jamcurve.functions import timefn as tf


def severe_city(jams: DataFrame) -> DataFrame:
    """Rows with a severe level in the loader's city."""
    return jams.where(F.col("level").isin(*SEVERE_LEVELS) & (F.col("city") == F.lit(SAO_PAULO)))


def known_streets(jams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean rows: severe, in the city, with a street listed in the alias file.

    A left-semi join keeps each input row once however many alias lines its
    street has; repeated input rows stay repeated.
    """
    listed = aliases.select("street").distinct()
    return (severe_city(jams)
            .where(F.col("street").isNotNull())
            .join(listed, "street", "left_semi"))


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """One row per raw street: the name of its first alias line and its fan-out."""
    return (aliases.groupBy("street")
            .agg(F.min(F.struct("line_no", "new_street")).alias("first"),
                 F.countDistinct("new_street").cast("int").alias("n_aliases"))
            .select("street", F.col("first.new_street").alias("new_street"),
                    F.col("first.line_no").alias("line_no"), "n_aliases"))


def map_streets(jams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean rows joined to every matching alias line (inner, byte-exact).

    The join itself drops unknown and null streets, so no separate
    membership filter is needed.  Adds ``ts_us`` (local microseconds).
    """
    lines = aliases.select("street", "new_street", "line_no")
    return (severe_city(jams)
            .join(lines, "street", "inner")
            .withColumn("ts_us", tf.local_micros("pub_utc_date")))


def dedup_observations(mapped: DataFrame) -> DataFrame:
    """One row per (local instant, geometry) in the loader's order.

    Winner: greatest street (code-point order), then greatest level, then
    greatest length (null lowest), then smallest alias line.  Expressed as a
    ``max`` over an ordered struct so that Spark aggregates partially on the
    map side before the shuffle; a hot key or a pile of identical copies
    collapses before it reaches a single task.
    """
    order = F.struct(
        F.col("street"), F.col("level"), F.col("length"),
        (-F.col("line_no")).alias("neg_line_no"), F.col("new_street"))
    return (mapped.where(F.col("line_geojson").isNotNull())
            .groupBy("ts_us", "line_geojson")
            .agg(F.max(order).alias("w"))
            .select("ts_us", "line_geojson",
                    F.col("w.street").alias("street"),
                    F.col("w.new_street").alias("new_street"),
                    F.col("w.level").alias("level"),
                    F.col("w.length").alias("length"),
                    (-F.col("w.neg_line_no")).alias("line_no")))
