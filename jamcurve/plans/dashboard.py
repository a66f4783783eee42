"""What the dashboard shows, computed ahead for every selection that a user can make."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.domain import SAO_PAULO_REGION
from jamcurve.functions import geo
from jamcurve.functions import timefn as tf
from jamcurve.functions.numeric import round_half_even
from jamcurve.operators import profile
from jamcurve.operators.base import CATEGORIES
from jamcurve.plans.common import DEFAULT_END, DEFAULT_START, segment_base
from jamcurve.plans.indicators import scan_baseline
from jamcurve.plans.live import feed_docs, live_category_profiles, live_map_snapshot
from jamcurve.session import fresh_dir
from jamcurve.sources import feed, tables

#: A range of days, and a day picked without an end date.
PERIODS = {"range": (DEFAULT_START, DEFAULT_END), "day": (DEFAULT_START, None)}
SELECTION = ["category", "day_type", "new_street"]


def _periods_of(periods: dict[str, tuple[str, str | None]]) -> F.Column:
    """The names of the periods that a bucket lies in."""
    inside = [F.when(F.col("bucket_us").between(*profile.period_bounds(*bounds)), F.lit(name)) for name, bounds in periods.items()]
    return F.array_compact(F.array(*inside))


def _day_types() -> F.Column:
    return F.array(F.lit("ALL"), tf.day_class(tf.weekday_number("bucket_us")))


def selection_curves(base: DataFrame, periods: dict[str, tuple[str, str | None]]) -> DataFrame:
    """(period, category, day_type, new_street, time_hm, length_km), a null street meaning all; period 'global' is the whole history.

    Buckets are summed per street once; day types and periods only choose
    among these sums.  In the whole history, a bucket of only null lengths
    counts as 0.
    """
    sums = base.groupBy("category", "bucket_us", "new_street").agg(F.sum("length_km").alias("km")).withColumn("time_hm", tf.hm_label("bucket_us"))
    inside = F.when(F.col("km").isNotNull(), _periods_of(periods)).otherwise(F.array().cast("array<string>"))
    chosen = sums.select("*", F.explode(_day_types()).alias("day_type")).select("*", F.explode(F.concat(F.array(F.lit("global")), inside)).alias("period"))
    keys = ["period", "category", "day_type", "time_hm"]
    means = chosen.groupBy(*keys, "new_street").agg(F.avg(F.coalesce("km", F.lit(0.0))).alias("km"))
    return means.groupingSets([[*keys, "new_street"], keys], *keys, "new_street").agg(F.sum("km").alias("length_km")).select("period", *SELECTION, "time_hm", "length_km")


def selection_segments(base: DataFrame, periods: dict[str, tuple[str, str | None]]) -> DataFrame:
    """(period, category, day_type, new_street, line_geojson, lat_sum, n_points): each affected segment once per selection.

    Base rows collapse to one per street and geometry before a geometry is parsed.
    """
    shown = F.flatten(F.transform(_periods_of(periods), lambda p: F.transform(_day_types(), lambda d: F.struct(p.alias("period"), d.alias("day_type")))))
    seen = base.where("length_km is not null").select("category", "new_street", "line_geojson", F.explode(shown).alias("s")).distinct()
    lines = seen.groupBy("category", "new_street", "line_geojson").agg(F.collect_list("s").alias("shown"))
    sums = F.transform(F.array(geo.linestring_points("line_geojson")), lambda p: F.struct(
        F.aggregate(p, F.lit(0.0), lambda total, x: total + x["lat"]).alias("lat_sum"), F.when(p.isNull(), 0).otherwise(F.size(p)).alias("n_points")))
    parsed = lines.select("category", "new_street", "line_geojson", "shown", F.explode(sums).alias("points"))
    chosen = parsed.select("*", F.explode("shown").alias("s")).select("s.*", "category", F.explode(F.array("new_street", F.lit(None))).alias("new_street"), "line_geojson", "points.*")
    return chosen.groupBy("period", *SELECTION, "line_geojson").agg(F.first("lat_sum").alias("lat_sum"), F.first("n_points").alias("n_points"))


def dashboard_publish(spark: SparkSession, root: str, out: str | None = None, periods: dict[str, tuple[str, str | None]] = PERIODS,
                      stored_base: str | None = None) -> DataFrame:
    """Indicator, number of segments and map centre of every selection in every period.

    The history is read once.  Written below ``out``: the base, the profile
    ``curves`` and the affected ``segments`` of each period and selection.
    """
    out = out or fresh_dir(spark, "dashboard")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    base = written(segment_base(spark, root, 30, stored_base=stored_base).select("category", "bucket_us", "new_street", "line_geojson", "length_km"), "base")
    curves = written(selection_curves(base, periods), "curves")
    segments = written(selection_segments(base, periods), "segments")

    km = lambda period: F.when(F.col("period") == period, F.col("length_km"))
    local = F.array(*(F.struct(F.lit(p).alias("period"), round_half_even(F.avg(km(p)), 2).alias("mean_local")) for p in periods))
    indicators = curves.groupBy(*SELECTION).agg(round_half_even(F.avg(km("global")), 2).alias("mean_global"),
                                                round_half_even(F.stddev_samp(km("global")), 2).alias("std_global"), local.alias("local"))
    rows = indicators.select("*", F.inline("local")).where("mean_local is not null").drop("local")
    maps = segments.groupBy("period", *SELECTION).agg(F.count("*").alias("n_segments"), F.try_divide(F.sum("lat_sum"), F.sum("n_points")).alias("center_lat"))
    # Both have one row per selection; a null street is a value of its own here, as in any grouping.
    values = ["mean_local", "mean_global", "std_global", "n_segments", "center_lat"]
    both = rows.unionByName(maps, allowMissingColumns=True).groupBy("period", *SELECTION).agg(*(F.max(c).alias(c) for c in values))
    region = tables.read_table(spark, root, "region_centers").where(F.col("region") == SAO_PAULO_REGION).select("mpbx_center").first()
    centre = F.when(F.col("new_street").isNull(), F.lit(region[0] if region else None).cast("double")).otherwise(F.col("center_lat"))
    change = F.when(F.col("mean_global") != 0, F.try_divide(F.col("mean_local") - F.col("mean_global"), F.col("mean_global")))
    return both.select("period", *SELECTION, "mean_local", "mean_global", "std_global", (F.col("mean_global") - F.col("std_global")).alias("lower"),
                       (F.col("mean_global") + F.col("std_global")).alias("upper"), change.alias("rel_change"), "n_segments", centre.alias("center_lat"))


def live_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Per category, the latest slot of the newest publication's day against the baseline, and the centre of the live map."""
    newest = feed.valid_documents(feed_docs(spark, root)).agg(F.max("end_ts").alias("t")).select(tf.local_date(tf.local_micros("t"))).first()[0]
    live = live_category_profiles(spark, root, str(newest or dt.date(1970, 1, 1)))
    slots = live.groupBy("category").agg(F.max(F.struct("time_hm", "length_km")).alias("l")).select("category", "l.*")
    points = live_map_snapshot(spark, root).select("lat", F.explode(F.when(F.col("level") == 3, F.array(F.lit(CATEGORIES[0]))).otherwise(
        F.array(*map(F.lit, CATEGORIES)))).alias("category"))
    centres = points.groupBy("category").agg(F.avg("lat").alias("center_lat"), F.count("*").alias("n_points"))
    rows = spark.createDataFrame([(c,) for c in CATEGORIES], "category string").join(slots, "category", "left").join(centres, "category", "left")
    out = rows.join(scan_baseline(spark, root).select("category", "time_hm", "mean"), ["category", "time_hm"], "left")
    return out.select("category", "time_hm", "length_km", "mean", F.when(F.col("mean") != 0, F.try_divide(F.col("length_km") - F.col("mean"), F.col("mean"))).alias("rel_change"),
                      "center_lat", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"))
