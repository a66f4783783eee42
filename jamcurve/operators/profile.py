"""The three-step congestion profile and its building blocks.

Step 1: per (bucket, street) the sum of segment kilometres.
Step 2: per (time of day, street) the mean of step 1 over the buckets in which
        the street was present (absent days are not zeros).
Step 3: per time of day the sum of step 2 over streets.

Extra grouping dimensions (category, day type, week, street ...) are carried
through all three steps, so one pass computes every slice at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamcurve.functions import timefn as tf
from jamcurve.functions.numeric import round_half_even

# Morning and evening peak bands, inclusive 'HH:MM' text ranges.
PEAK_BANDS = (("am", "06:00", "10:00"), ("pm", "15:00", "20:00"))


def period_bounds(start: str, end: str | None = None) -> tuple[int, int]:
    """Local-microsecond bounds of the closed period [start 00:00, end 00:00], without ``end`` of the whole day ``start``."""
    lo = tf.day_start_micros(start)
    return lo, lo + tf.MICROS_PER_DAY - tf.MICROS_PER_SECOND if end is None else tf.day_start_micros(end)


def in_period(base: DataFrame, start: str, end: str | None) -> DataFrame:
    """Base rows whose bucket lies in the closed period, rows with nulls dropped."""
    lo, hi = period_bounds(start, end)
    return base.where(F.col("bucket_us").between(lo, hi) & F.col("length_km").isNotNull())


def bucket_sums(base: DataFrame, dims: Sequence[str] = (), zero_null_sums: bool = False) -> DataFrame:
    """Step 1: kilometres per (dims, bucket, street), with the bucket's slot label."""
    total = F.sum("length_km")
    if zero_null_sums:
        total = F.coalesce(total, F.lit(0.0))
    return (base.groupBy(*dims, "bucket_us", "new_street")
            .agg(total.alias("length_km"))
            .withColumn("time_hm", tf.hm_label("bucket_us")))


def slot_means(sums: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Step 2: mean of the step-1 values per (dims, time of day, street)."""
    return (sums.groupBy(*dims, "time_hm", "new_street")
            .agg(F.avg("length_km").alias("length_km")))


def slot_totals(means: DataFrame, dims: Sequence[str] = ()) -> DataFrame:
    """Step 3: sum over streets per (dims, time of day)."""
    return means.groupBy(*dims, "time_hm").agg(F.sum("length_km").alias("length_km"))


def three_step(base: DataFrame, dims: Sequence[str] = (), zero_null_sums: bool = False) -> DataFrame:
    """The full profile: one row per (dims, time_hm) with ``length_km``."""
    return slot_totals(slot_means(bucket_sums(base, dims, zero_null_sums), dims), dims)


def baseline_curves(base: DataFrame, dims: Sequence[str] = ("category",)) -> DataFrame:
    """The profile of all base rows as published: ``mean`` and its bands of ten percent, to one decimal."""
    v = F.col("length_km")
    return (three_step(base.where(v.isNotNull()), dims)
            .select(*dims, "time_hm", round_half_even(v, 1).alias("mean"), round_half_even(v * 0.9, 1).alias("mean_m10"),
                    round_half_even(v * 1.1, 1).alias("mean_p10")))


def peak_band(time_hm) -> F.Column:
    """'am', 'pm' or 'off' for an 'HH:MM' label (inclusive text ranges)."""
    expr = F.lit("off")
    for name, lo, hi in reversed(PEAK_BANDS):
        expr = F.when(F.col(time_hm).between(lo, hi), F.lit(name)).otherwise(expr)
    return expr


def in_peak(time_hm: str) -> F.Column:
    cond = F.lit(False)
    for _, lo, hi in PEAK_BANDS:
        cond = cond | F.col(time_hm).between(lo, hi)
    return cond
