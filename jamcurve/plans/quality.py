"""Data-quality reports and dimension lookups: aliases, options, regions, jam table health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamcurve.domain import SAO_PAULO, SAO_PAULO_REGION, SEVERE_LEVELS
from jamcurve.functions import geo
from jamcurve.functions import timefn as tf
from jamcurve.operators import clean
from jamcurve.plans.common import alias_streets
from jamcurve.session import fresh_dir
from jamcurve.sources import tables


def region_center(spark: SparkSession, root: str, region: str | None = None) -> DataFrame:
    """Map centre per region (or of one region) for the initial map view."""
    centers = tables.read_table(spark, root, "region_centers")
    if region is not None:
        centers = centers.where(F.col("region") == region)
    return centers.select("region", F.col("city_la").alias("lat"), F.col("city_lo").alias("lon"),
                          F.col("mpbx_center").alias("center_lat"))


def street_option_list(spark: SparkSession, root: str, region: str | None = None) -> DataFrame:
    """Distinct street choices per region (or of one region), numbered in code-point order."""
    options = tables.read_table(spark, root, "street_options")
    if region is not None:
        options = options.where(F.col("city") == region)
    options = options.select("city", "street").distinct()
    pos = F.row_number().over(Window.partitionBy("city").orderBy("street"))
    return options.select("city", "street", pos.cast("int").alias("pos"))


def street_options_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Readable names found only in the alias file or only in the city's option list."""
    names = tables.read_table(spark, root, "street_aliases").select(
        F.col("new_street").alias("street"), F.lit(1).alias("in_alias"), F.lit(0).alias("in_options"))
    offered = (tables.read_table(spark, root, "street_options")
               .where(F.col("city") == SAO_PAULO_REGION)
               .select("street", F.lit(0).alias("in_alias"), F.lit(1).alias("in_options")))
    both = names.unionByName(offered).groupBy("street").agg(
        F.max("in_alias").alias("a"), F.max("in_options").alias("o"))
    return (both.where(F.col("a") != F.col("o"))
            .select("street", F.when(F.col("a") == 1, F.lit("alias_only"))
                    .otherwise(F.lit("options_only")).alias("side")))


def alias_fanout_check(spark: SparkSession, root: str) -> DataFrame:
    """Raw streets that the alias file maps to more than one readable name."""
    lines = tables.read_table(spark, root, "street_aliases")
    return (lines.groupBy("street")
            .agg(F.sort_array(F.collect_set("new_street")).alias("new_streets"))
            .withColumn("n_names", F.size("new_streets").cast("int"))
            .where(F.col("n_names") >= 2)
            .select("street", "n_names", "new_streets"))


def unknown_streets(spark: SparkSession, root: str) -> DataFrame:
    """Raw street names of severe city jams that the alias file does not list."""
    jams = tables.read_table(spark, root, "jams")
    listed = alias_streets(spark, root)
    rows = (clean.severe_city(jams).where(F.col("street").isNotNull())
            .join(listed, "street", "left_anti"))
    return rows.groupBy("street").agg(
        F.count("*").alias("n_rows"), F.min("pub_utc_date").alias("first_seen"),
        F.max("pub_utc_date").alias("last_seen"))


def late_partition_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored in a different load partition than the UTC date of their publication."""
    jams = tables.read_table(spark, root, "jams")
    load_date = F.make_date("year", "month", "day")
    event_date = tf.utc_date("pub_utc_date")
    return (jams.select(load_date.alias("load_date"), event_date.alias("event_date"))
            .where(F.col("load_date") != F.col("event_date"))
            .groupBy("load_date", "event_date").agg(F.count("*").alias("n_rows")))


def unusable_geometries(jams: DataFrame) -> DataFrame:
    """Distinct geometry texts that are not usable line strings, with their row counts."""
    counts = (jams.where(F.col("line_geojson").isNotNull())
              .groupBy("line_geojson").agg(F.count("*").alias("n_rows")))
    # Each distinct text is parsed once, after the counting: the list of its
    # problems is exploded, so a usable text yields no row.  (A filter on the
    # parse result would be pushed below the aggregation and parse every row.)
    issues = F.when(geo.linestring_points("line_geojson").isNull(), F.array(F.lit("unusable_geometry")))
    bad = counts.select("line_geojson", "n_rows", F.explode(issues).alias("issue"))
    return bad.select("line_geojson", "n_rows")


def geometry_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the jam rows carrying unusable geometries to a quarantine table; report the texts.

    The report (one row per bad text) is stored first; the affected rows are
    then selected by a join with it, broadcast when its size is checked small.
    """
    jams = tables.read_table(spark, root, "jams")
    report_path, rows_path = fresh_dir(spark, "geometry-report"), fresh_dir(spark, "geometry-quarantine")
    unusable_geometries(jams).write.parquet(report_path)
    report = spark.read.schema("line_geojson string, n_rows long").parquet(report_path)
    texts = report.select("line_geojson")
    if report.count() <= tables.BROADCAST_MAX_ROWS:
        texts = F.broadcast(texts)
    (jams.join(texts, "line_geojson", "left_semi")
     .write.partitionBy("year", "month", "day").parquet(rows_path))
    return report


def duplicate_observation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: rows, exact repeats, and (instant, geometry) pairs with conflicting rows."""
    jams = tables.read_table(spark, root, "jams")
    cols = jams.columns
    distinct_rows = jams.groupBy(*cols).agg(F.count("*").alias("copies"))
    per_pair = (distinct_rows
                .groupBy(tf.utc_date("pub_utc_date").alias("event_date"),
                         "pub_utc_date", "line_geojson")
                .agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows")))
    conflict = F.col("line_geojson").isNotNull() & (F.col("distinct_rows") >= 2)
    return (per_pair.groupBy("event_date")
            .agg(F.sum("rows").alias("n_rows"),
                 (F.sum("rows") - F.sum("distinct_rows")).alias("n_repeats"),
                 F.count(F.when(conflict, 1)).alias("n_conflicts")))


def jam_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every jam row counted under the first cleaning rule it fails, or as kept.

    One scan and one aggregation: a failing row is grouped under its reason
    alone (these groups collapse on the map side), a passing row under its
    whole content, so exact copies among the passing rows fall into one group
    whose size gives the repeats.
    """
    jams = tables.read_table(spark, root, "jams")
    listed = alias_streets(spark, root).withColumn("listed", F.lit(True))
    flagged = jams.join(listed, "street", "left")
    reason = (F.when(F.col("level").isNull() | ~F.col("level").isin(*SEVERE_LEVELS), "level")
              .when(F.col("city").isNull() | (F.col("city") != F.lit(SAO_PAULO)), "city")
              .when(F.col("street").isNull(), "null_street")
              .when(F.col("listed").isNull(), "unknown_street")
              .when(F.col("line_geojson").isNull(), "null_geometry"))
    row = F.struct(*[F.col(c) for c in jams.columns])
    groups = (flagged.withColumn("reason", reason)
              .withColumn("row", F.when(F.col("reason").isNull(), row))
              .groupBy("reason", "row").agg(F.count("*").alias("n")))
    passed = F.col("reason").isNull()
    report = groups.select(F.explode(F.when(passed, F.array(
        F.struct(F.lit("kept").alias("reason"), F.lit(1).cast("long").alias("n_rows")),
        F.struct(F.lit("repeat").alias("reason"), (F.col("n") - 1).alias("n_rows"))))
        .otherwise(F.array(F.struct(F.col("reason").alias("reason"), F.col("n").alias("n_rows"))))).alias("r"))
    return (report.groupBy("r.reason").agg(F.sum("r.n_rows").alias("n_rows"))
            .where(F.col("n_rows") > 0).select("reason", "n_rows"))
