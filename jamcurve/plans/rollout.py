"""Extending the coverage: streets that the alias file misses, and cities without one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.domain import SAO_PAULO, SEVERE_LEVELS
from jamcurve.functions import timefn as tf
from jamcurve.functions.names import plain_name, readable_name, without_accents
from jamcurve.operators import clean, profile
from jamcurve.plans.quality import unknown_streets
from jamcurve.session import fresh_dir
from jamcurve.sources import tables


def alias_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unlisted street names with the alias line that they differ from only in case, accents or spaces.

    Of several matching lines the first counts; ``n_names`` above 1 means that
    a person has to choose.  The proposed lines are written to ``out`` in the
    form of the alias file.
    """
    aliases = tables.read_table(spark, root, "street_aliases")
    lines = aliases.groupBy(plain_name("street").alias("name")).agg(
        F.min(F.struct("line_no", "new_street")).alias("line"), F.countDistinct("new_street").alias("n_names"))
    unknown = unknown_streets(spark, root).select("street", "n_rows", plain_name("street").alias("name"))
    matched = unknown.join(tables.bounded_broadcast(spark, root, "street_aliases", lines), "name", "left").select(
        "street", "n_rows", "line.new_street", "line.line_no", F.coalesce("n_names", F.lit(0)).cast("long").alias("n_names"))
    path = fresh_dir(spark, "alias-repair")
    matched.write.parquet(path)
    found = spark.read.schema(matched.schema).parquet(path)
    found.where("new_street is not null").select("new_street", "street").coalesce(1).write.csv(
        out or fresh_dir(spark, "alias-lines"), header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return found


def city_key(city: Column | str) -> Column:
    """One key for all spellings of a city."""
    return F.trim(F.lower(without_accents(city)))


def city_base(jams: DataFrame) -> DataFrame:
    """Base rows (category 3-4-5) of every city, its spellings being one; raw street names serve as readable ones."""
    known = jams.where(F.col("level").isin(*SEVERE_LEVELS) & F.col("city").isNotNull() & F.col("street").isNotNull() & F.col("line_geojson").isNotNull())
    seen = (known.groupBy(city_key("city").alias("city_key"), tf.local_micros("pub_utc_date").alias("ts_us"), "line_geojson")
            .agg(F.max(F.struct("street", "level", "length")).alias("w")))
    return (seen.groupBy("city_key", tf.round_micros("ts_us", 30).alias("bucket_us"), F.col("w.street").alias("new_street"), "line_geojson")
            .agg((F.avg("w.length") / 1000.0).alias("length_km")).where("length_km is not null"))


def city_rollout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each city's congestion curve in short, to judge whether its data suffices.

    The base rows of every city are written to ``out``, one folder each.
    """
    path = out or fresh_dir(spark, "city-base")
    base = city_base(tables.read_table(spark, root, "jams")).withColumn("city", F.col("city_key"))
    base.hint("rebalance", "city").write.partitionBy("city").parquet(path)
    stored = spark.read.schema(base.schema).parquet(path)
    # One pass over days and streets before distinct values are counted.
    size = stored.groupBy("city_key", tf.local_date("bucket_us").alias("day"), "new_street").agg(F.lit(1)).groupBy("city_key").agg(
        F.countDistinct("day").alias("n_days"), F.countDistinct("new_street").alias("n_streets"))
    curve = profile.three_step(stored, ["city_key"]).groupBy("city_key").agg(
        F.avg("length_km").alias("mean_km"), F.min(F.struct((-F.col("length_km")).alias("km"), "time_hm")).alias("peak"))
    return size.join(curve, "city_key").select("city_key", "n_days", "n_streets", "mean_km", (-F.col("peak.km")).alias("peak_km"), F.col("peak.time_hm").alias("peak_time_hm"))


def alias_draft(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A readable name for every street of every city, drafted from the feed's spelling.

    ``listed_name`` is what the existing alias file says, where it covers the
    city: it shows how far the drafts can be trusted.  Each city's lines are
    written to ``out`` in the form of the alias file, one folder per city.
    """
    severe = tables.read_table(spark, root, "jams").where(F.col("level").isin(*SEVERE_LEVELS) & F.col("city").isNotNull() & F.col("street").isNotNull())
    # Names are made once per spelling, not per row.
    spellings = severe.groupBy("city", "street").agg(F.count(F.lit(1)).alias("n_rows"))
    streets = spellings.groupBy(city_key("city").alias("city_key"), "street").agg(F.sum("n_rows").alias("n_rows"))
    aliases = tables.read_table(spark, root, "street_aliases")
    covered = clean.alias_lookup(aliases).select("street", city_key(F.lit(SAO_PAULO)).alias("city_key"), F.col("new_street").alias("listed_name"))
    drafted = streets.withColumn("new_street", readable_name("street")).where("new_street <> ''").join(
        tables.bounded_broadcast(spark, root, "street_aliases", covered), ["city_key", "street"], "left").select(
        "city_key", "street", "new_street", "n_rows", "listed_name")
    path = fresh_dir(spark, "alias-draft")
    drafted.write.parquet(path)
    stored = spark.read.schema(drafted.schema).parquet(path)
    stored.select("new_street", "street", F.col("city_key").alias("city")).hint("rebalance", "city").write.partitionBy("city").csv(
        out or fresh_dir(spark, "alias-draft-lines"), header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return stored
