"""Named congestion-profile queries over the jam history.

Each query takes ``(spark, data_dir)`` plus optional parameters and returns a
lazy DataFrame.  Period queries read only the observations that can round
into their period; history-wide queries read the whole jam table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamcurve.functions import timefn as tf
from jamcurve.operators import base as base_ops
from jamcurve.operators import profile
from jamcurve.operators.base import CATEGORY_ALL
from jamcurve.plans.common import DEFAULT_END, DEFAULT_START, period_segment_base, segment_base
from jamcurve.sources import tables


def _period_all(spark, root, start, end, stored_base=None) -> DataFrame:
    base = period_segment_base(spark, root, start, end, stored_base=stored_base)
    return base.where(F.col("category") == CATEGORY_ALL)


def street_bucket_sum(spark: SparkSession, root: str, start: str = DEFAULT_START,
                      end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Level one of the profile: kilometres per street and 30-minute bucket."""
    sums = profile.bucket_sums(_period_all(spark, root, start, end, stored_base))
    return sums.select(tf.ntz_from_micros("bucket_us").alias("bucket"), "new_street",
                       "time_hm", "length_km")


def street_slot_mean(spark: SparkSession, root: str, start: str = DEFAULT_START,
                     end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Level two: typical kilometres per street and time of day (present buckets only)."""
    means = profile.slot_means(profile.bucket_sums(_period_all(spark, root, start, end, stored_base)))
    return means.select("time_hm", "new_street", "length_km")


def congestion_profile(spark: SparkSession, root: str, start: str = DEFAULT_START,
                       end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """City congestion profile: km of jams by time of day, category 3-4-5, all streets."""
    return profile.three_step(_period_all(spark, root, start, end, stored_base)).select("time_hm", "length_km")


def profile_daytype(spark: SparkSession, root: str, start: str = DEFAULT_START,
                    end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Profile split into business days ('BD') and weekends ('FD')."""
    base = _period_all(spark, root, start, end, stored_base).withColumn(
        "weekday", tf.day_class(tf.weekday_number("bucket_us")))
    return profile.three_step(base, ["weekday"]).select("weekday", "time_hm", "length_km")


def profile_by_dow(spark: SparkSession, root: str, start: str = DEFAULT_START,
                   end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Profile for each day of the week, Monday = 0 ... Sunday = 6."""
    base = _period_all(spark, root, start, end, stored_base).withColumn("week", tf.weekday_number("bucket_us"))
    return profile.three_step(base, ["week"]).select("week", "time_hm", "length_km")


def profile_street(spark: SparkSession, root: str, start: str = DEFAULT_START,
                   end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Profile of every single street (step 3 over one street is its step-2 value)."""
    return profile.three_step(_period_all(spark, root, start, end, stored_base), ["new_street"]) \
        .select("new_street", "time_hm", "length_km")


def corridor_profile(spark: SparkSession, root: str, start: str = DEFAULT_START,
                     end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Profile of each traffic corridor: the sum of the typical kilometres of its streets.

    A street of two corridors counts in both.  Corridors meet the streets' few
    typical values, not the base rows.
    """
    corridors = tables.read_table(spark, root, "corridors")
    members = tables.bounded_broadcast(spark, root, "corridors", corridors.distinct())
    means = street_slot_mean(spark, root, start, end, stored_base)
    return means.join(members, "new_street").groupBy("corridor", "time_hm").agg(F.sum("length_km").alias("length_km"))


def profile_category(spark: SparkSession, root: str, start: str = DEFAULT_START,
                     end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Profile for both severity categories, '3-4-5' and '4-5'."""
    base = period_segment_base(spark, root, start, end, stored_base=stored_base)
    return profile.three_step(base, ["category"]).select("category", "time_hm", "length_km")


def profile_cube(spark: SparkSession, root: str, start: str = DEFAULT_START,
                 end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Every dashboard combination: category x day type (ALL/BD/FD) x street or all streets.

    Day types are produced by exploding each base row into 'ALL' and its own
    class; the street-or-all choice is one grouping-sets aggregation over the
    step-2 rows (a street's profile is its own step-2 value).
    """
    base = (period_segment_base(spark, root, start, end, stored_base=stored_base)
            .withColumn("day_type", F.explode(F.array(
                F.lit("ALL"), tf.day_class(tf.weekday_number("bucket_us"))))))
    dims = ["category", "day_type"]
    means = profile.slot_means(profile.bucket_sums(base, dims), dims)
    cube = means.groupingSets(
        [["category", "day_type", "time_hm", "new_street"], ["category", "day_type", "time_hm"]],
        "category", "day_type", "time_hm", "new_street",
    ).agg(F.sum("length_km").alias("length_km"))
    return cube.select("category", "day_type", "new_street", "time_hm", "length_km")


def peak_bands(spark: SparkSession, root: str, start: str = DEFAULT_START,
               end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Profile summarised inside the morning / evening peak bands and outside them."""
    prof = congestion_profile(spark, root, start, end, stored_base)
    return (prof.withColumn("band", profile.peak_band("time_hm"))
            .groupBy("band")
            .agg(F.count("*").cast("int").alias("n_slots"),
                 F.avg("length_km").alias("mean_km"),
                 F.max("length_km").alias("max_km")))


def category_share(spark: SparkSession, root: str, start: str = DEFAULT_START,
                   end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Share of level 4-5 kilometres in all severe (3-4-5) kilometres per time of day."""
    prof = profile_category(spark, root, start, end, stored_base)
    wide = prof.groupBy("time_hm").agg(
        F.max(F.when(F.col("category") == "3-4-5", F.col("length_km"))).alias("km_345"),
        F.max(F.when(F.col("category") == "4-5", F.col("length_km"))).alias("km_45"),
        F.count(F.when(F.col("category") == "3-4-5", 1)).alias("has_345"))
    return (wide.where(F.col("has_345") > 0)
            .select("time_hm", "km_345",
                    F.coalesce("km_45", F.lit(0.0)).alias("km_45"))
            .withColumn("share", F.when(F.col("km_345") != 0,
                                        F.try_divide(F.col("km_45"), F.col("km_345")))))


def weekday_weekend_compare(spark: SparkSession, root: str, start: str = DEFAULT_START,
                            end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Business-day against weekend profile, slot by slot, with relative change."""
    prof = profile_daytype(spark, root, start, end, stored_base)
    wide = prof.groupBy("time_hm").agg(
        F.max(F.when(F.col("weekday") == "BD", F.col("length_km"))).alias("bd_km"),
        F.max(F.when(F.col("weekday") == "FD", F.col("length_km"))).alias("fd_km"))
    return wide.withColumn(
        "rel_change", F.when(F.col("bd_km") != 0,
                             F.try_divide(F.col("fd_km") - F.col("bd_km"), F.col("bd_km"))))


def top_streets_peak(spark: SparkSession, root: str, start: str = DEFAULT_START,
                     end: str | None = DEFAULT_END, top: int = 20, stored_base: str | None = None) -> DataFrame:
    """The streets with the most typical congestion inside the peak bands (top-k report)."""
    means = street_slot_mean(spark, root, start, end, stored_base)
    per_street = (means.where(profile.in_peak("time_hm"))
                  .groupBy("new_street").agg(F.avg("length_km").alias("peak_km")))
    ordering = [F.col("peak_km").desc(), F.col("new_street").asc()]
    best = per_street.orderBy(*ordering).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("rank"),
                       "new_street", "peak_km")


# --- history-wide day curves --------------------------------------------------------------

def day_curve(spark: SparkSession, root: str, stored_base: str | None = None) -> DataFrame:
    """km per (local date, slot): sum of category 3-4-5 base kilometres of that bucket."""
    base = segment_base(spark, root, 30, stored_base=stored_base)
    base = base.where((F.col("category") == CATEGORY_ALL) & F.col("length_km").isNotNull())
    week = tf.weekday_number("bucket_us")
    return (base.groupBy("bucket_us").agg(F.sum("length_km").alias("length_km"))
            .select(tf.local_date("bucket_us").alias("local_date"),
                    tf.hm_label("bucket_us").alias("time_hm"),
                    tf.day_class(week).alias("weekday"), "length_km"))


def profile_all_days(spark: SparkSession, root: str, stored_base: str | None = None) -> DataFrame:
    """Congestion curve of every single day over the whole history."""
    return day_curve(spark, root, stored_base).select("local_date", "time_hm", "weekday", "length_km")


def daily_peak(spark: SparkSession, root: str, stored_base: str | None = None) -> DataFrame:
    """Per day: the peak slot (earliest on ties), its kilometres and the day's mean."""
    curve = day_curve(spark, root, stored_base)
    best = F.min(F.struct((-F.col("length_km")).alias("neg_km"), F.col("time_hm")))
    return (curve.groupBy("local_date")
            .agg(best.alias("b"), F.avg("length_km").alias("mean_km"),
                 F.max("weekday").alias("weekday"))
            .select("local_date", F.col("b.time_hm").alias("peak_time_hm"),
                    (-F.col("b.neg_km")).alias("peak_km"), "mean_km", "weekday"))


def slot_km_quantiles(spark: SparkSession, root: str,
                      quantiles: tuple[float, ...] = (0.1, 0.5, 0.9),
                      stored_base: str | None = None) -> DataFrame:
    """10th / 50th / 90th percentiles of daily slot kilometres per time of day.

    Each percentile is the member of the slot's daily values whose rank (the
    number of values at most it) lies closest to q * n_days, the smaller value
    on ties.  The input is already reduced to one value per (date, slot), so a
    slot's window holds one row per day of history.
    """
    curve = day_curve(spark, root, stored_base)
    upto = Window.partitionBy("time_hm").orderBy("length_km") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (curve.withColumn("le", F.count("*").over(upto))
              .withColumn("n", F.count("*").over(Window.partitionBy("time_hm"))))
    picks = [F.min(F.struct(F.abs(F.col("le") - F.col("n") * q).alias("err"),
                            F.col("length_km").alias("v")))["v"].alias(f"p{int(round(q * 100))}")
             for q in quantiles]
    return (ranked.groupBy("time_hm")
            .agg(F.max("n").alias("n_days"), *picks)
            .select("time_hm", "n_days", *[f"p{int(round(q * 100))}" for q in quantiles]))


# --- base tables as queries ---------------------------------------------------------------

def base_30min(spark: SparkSession, root: str) -> DataFrame:
    """Per-segment mean km per 30-minute bucket, both categories, whole history."""
    return base_ops.present_base(segment_base(spark, root, 30))


def base_5min(spark: SparkSession, root: str) -> DataFrame:
    """Per-segment mean km per 5-minute bucket, both categories, whole history."""
    return base_ops.present_base(segment_base(spark, root, 5))


def segment_persistence(spark: SparkSession, root: str, start: str = DEFAULT_START,
                        end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Per segment and local day: the longest run of consecutive congested 30-minute buckets.

    Category 3-4-5 base rows of the period (nulls dropped).  Runs are found by
    the gaps-and-islands rule: within a (street, segment, day) the bucket
    index minus its rank is constant along a run.  A window holds at most the
    48 buckets of one segment-day.  ``run_start`` is the slot where the
    longest run begins (the earliest on ties).
    """
    base = _period_all(spark, root, start, end, stored_base)
    slot = (F.col("bucket_us") / F.lit(30 * tf.MICROS_PER_MINUTE)).cast("long")
    keyed = (base.select("new_street", "line_geojson", "bucket_us").distinct()
             .withColumn("local_date", tf.local_date("bucket_us"))
             .withColumn("slot", slot))
    seg_day = ["new_street", "line_geojson", "local_date"]
    rank = F.row_number().over(Window.partitionBy(*seg_day).orderBy("slot"))
    runs = (keyed.withColumn("island", F.col("slot") - rank)
            .groupBy(*seg_day, "island")
            .agg(F.count("*").alias("run_len"), F.min("bucket_us").alias("run_from")))
    best = F.max(F.struct(F.col("run_len"), (-F.col("run_from")).alias("neg_from")))
    return (runs.groupBy(*seg_day)
            .agg(F.sum("run_len").alias("n_buckets"), best.alias("b"))
            .select(*seg_day, F.col("n_buckets").cast("int").alias("n_buckets"),
                    F.col("b.run_len").cast("int").alias("longest_run"),
                    tf.hm_label(-F.col("b.neg_from")).alias("run_start")))


def street_week_trend(spark: SparkSession, root: str, stored_base: str | None = None) -> DataFrame:
    """Week-over-week change of each street's typical peak-band congestion, whole history.

    Per local week (Monday start, of the rounded bucket) a street's typical
    kilometres per slot are its step-2 values within that week; peak_km is
    their mean over the peak-band slots.  prev_peak_km is the street's value
    in the preceding calendar week (null when it had none), rel_change the
    relative change.  The window holds one row per week of one street.
    """
    base = segment_base(spark, root, 30, stored_base=stored_base)
    base = base.where((F.col("category") == CATEGORY_ALL) & F.col("length_km").isNotNull())
    day = tf.local_date("bucket_us")
    base = base.withColumn("week_start", F.date_sub(day, tf.weekday_number("bucket_us")))
    means = profile.slot_means(profile.bucket_sums(base, ["week_start"]), ["week_start"])
    weekly = (means.where(profile.in_peak("time_hm"))
              .groupBy("new_street", "week_start").agg(F.avg("length_km").alias("peak_km")))
    prev = F.lag(F.struct("week_start", "peak_km")).over(Window.partitionBy("new_street").orderBy("week_start"))
    out = weekly.withColumn("p", prev).withColumn(
        "prev_peak_km", F.when(F.col("p.week_start") == F.date_sub("week_start", 7), F.col("p.peak_km")))
    return out.select("new_street", "week_start", "peak_km", "prev_peak_km",
                      F.when(F.col("prev_peak_km") != 0,
                             F.try_divide(F.col("peak_km") - F.col("prev_peak_km"),
                                          F.col("prev_peak_km"))).alias("rel_change"))


# The feed is polled every five minutes: a jam missing for longer was gone.
POLLING_SECONDS = 300


def jam_duration(spark: SparkSession, root: str, gap_seconds: int = POLLING_SECONDS) -> DataFrame:
    """How long each jam stayed in the feed, and its longest stretch without a gap of more than ``gap_seconds``.

    Repeated and conflicting rows of one instant collapse before the shuffle;
    what is left of a jam is at most one row for each publication.
    """
    seen = tables.read_table(spark, root, "jams").select("jam_uuid", F.unix_micros("pub_utc_date").alias("us")).distinct()
    jam = Window.partitionBy("jam_uuid").orderBy("us")
    begins = F.coalesce(F.col("us") - F.lag("us").over(jam) > gap_seconds * tf.MICROS_PER_SECOND, F.lit(True))
    stretches = (seen.withColumn("begins", begins).withColumn("stretch", F.count_if("begins").over(jam))
                 .groupBy("jam_uuid", "stretch").agg(F.min("us").alias("lo"), F.max("us").alias("hi"), F.count("*").alias("n")))
    seconds = lambda us: us / float(tf.MICROS_PER_SECOND)
    return stretches.groupBy("jam_uuid").agg(
        F.timestamp_micros(F.min("lo")).alias("first_seen"), F.timestamp_micros(F.max("hi")).alias("last_seen"), F.sum("n").alias("n_publications"),
        seconds(F.max("hi") - F.min("lo")).alias("duration_s"), seconds(F.max(F.col("hi") - F.col("lo"))).alias("longest_stretch_s"))
