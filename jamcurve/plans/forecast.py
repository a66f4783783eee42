"""Forecast of next week's congestion from the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.functions import timefn as tf
from jamcurve.jobs import store
from jamcurve.operators.base import CATEGORY_ALL
from jamcurve.plans.common import DEFAULT_AS_OF, segment_base

HISTORY_START = "2024-03-04"
SLOT_US = 30 * tf.MICROS_PER_MINUTE
SLOTS_PER_DAY = 48
#: Weight of a slot and of each of its two neighbours in a forecast.
WEIGHTS = {-1: 0.25, 0: 0.5, 1: 0.25}


def congestion_forecast(spark: SparkSession, root: str, first_day: str = DEFAULT_AS_OF, since: str = HISTORY_START,
                        stored_base: str | None = None) -> DataFrame:
    """Kilometres expected in each half hour of the week from ``first_day`` on, per street and (null street) for the whole city.

    The forecast is the mean of the same time of day over the business days or
    weekend days since ``since``, half hours without congestion being 0,
    smoothed over the slots before and after.  A single weekday has too few
    dates for a steady mean.  Nothing from ``first_day`` on is learned from;
    ``actual_km`` shows what came.
    """
    start, end = tf.day_start_micros(since), tf.day_start_micros(first_day)
    base = segment_base(spark, root, 30, stored_base=stored_base).where((F.col("category") == CATEGORY_ALL) & F.col("length_km").isNotNull())
    sums = base.where(F.col("bucket_us") < end + 7 * tf.MICROS_PER_DAY).groupBy("bucket_us", "new_street").agg(F.sum("length_km").alias("km"))
    # Each half hour's sum counts for its street and for the city; past ones fall together by slot before the shuffle.
    past, week_day = F.col("bucket_us") < end, tf.day_class(tf.weekday_number("bucket_us"))
    slot = F.pmod("bucket_us", F.lit(tf.MICROS_PER_DAY)) / SLOT_US
    both = sums.select("*", F.explode(F.array("new_street", F.lit(None).cast("string"))).alias("place"))
    cells = both.groupBy("place", F.when(~past, F.col("bucket_us")).alias("bucket_us"), week_day.alias("weekday"), slot.cast("int").alias("slot")).agg(
        F.sum("km").alias("km"), F.sum(F.when(F.col("bucket_us") >= start, F.col("km"))).alias("learned")).withColumn("place", F.struct("place"))
    learned = cells.where("bucket_us is null")
    weekend = [day.weekday() >= 5 for day in store.day_range(since, first_day)[:-1]]
    n_days = F.when(F.col("weekday") == "FD", weekend.count(True)).otherwise(weekend.count(False))
    spread = F.explode(F.array(*(F.struct(F.pmod(F.col("slot") + by, F.lit(SLOTS_PER_DAY)).alias("slot"), F.lit(w).alias("weight")) for by, w in WEIGHTS.items())))
    expected = (learned.select("place", "weekday", spread.alias("s"), F.try_divide("learned", n_days).alias("km"))
                .groupBy("place", "weekday", "s.slot").agg(F.sum(F.col("km") * F.col("s.weight")).alias("forecast_km")))
    bucket = F.explode(F.sequence(F.lit(end).cast("long"), F.lit(end + 7 * tf.MICROS_PER_DAY - SLOT_US).cast("long"), F.lit(SLOT_US).cast("long")))
    wanted = learned.select("place").distinct().select("place", bucket.alias("bucket_us")).select("*", week_day.alias("weekday"), slot.cast("int").alias("slot"))
    actual = cells.where("bucket_us is not null").select("place", "bucket_us", F.col("km").alias("actual_km"))
    return (wanted.join(expected, ["place", "weekday", "slot"], "left").join(actual, ["place", "bucket_us"], "left")
            .select(tf.ntz_from_micros("bucket_us").alias("bucket"), "place.place", F.coalesce("forecast_km", F.lit(0.0)).alias("forecast_km"),
                    F.coalesce("actual_km", F.lit(0.0)).alias("actual_km")).withColumnRenamed("place", "new_street"))
