"""Indicators, baselines and validation against the authority's slowness curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamcurve.functions import timefn as tf
from jamcurve.functions.numeric import round_half_even
from jamcurve.operators import profile
from jamcurve.operators.base import CATEGORY_ALL
from jamcurve.plans.common import DEFAULT_END, DEFAULT_START, segment_base
from jamcurve.plans.profiles import day_curve
from jamcurve.sources import tables


def _indicator_aggs():
    local = F.when(F.col("curve") == "local", F.col("length_km"))
    glob = F.when(F.col("curve") == "global", F.col("length_km"))
    return [round_half_even(F.avg(local), 2).alias("mean_local"),
            round_half_even(F.avg(glob), 2).alias("mean_global"),
            round_half_even(F.stddev_samp(glob), 2).alias("std_global"),
            F.count(F.when(F.col("curve") == "local", 1)).alias("n_local")]


def _rel_change(value: str, reference: str) -> F.Column:
    return F.when(F.col(reference) != 0,
                  F.try_divide(F.col(value) - F.col(reference), F.col(reference)))


def _both_curves(base: DataFrame, start: str, end: str, keep_null_local: bool) -> DataFrame:
    """Base rows tagged 'global' (all of them) and also 'local' (those in the period).

    Both curves then come out of one pass over one base: the history is
    scanned, cleaned and deduplicated once, not once per curve.
    """
    lo, hi = profile.period_bounds(start, end)
    local = F.col("bucket_us").between(lo, hi)
    if not keep_null_local:
        local = local & F.col("length_km").isNotNull()
    tags = F.array(F.lit("global"), F.when(local, F.lit("local")))
    return base.withColumn("curve", F.explode(tags)).where(F.col("curve").isNotNull())


def _curve_steps(tagged: DataFrame, dims: list[str]) -> DataFrame:
    """Steps 1-2 per curve; the baseline ('global') counts an all-null bucket as 0."""
    sums = profile.bucket_sums(tagged, ["curve", *dims])
    sums = sums.withColumn("length_km", F.when(F.col("curve") == "global", F.coalesce("length_km", F.lit(0.0)))
                           .otherwise(F.col("length_km")))
    return profile.slot_means(sums, ["curve", *dims])


def period_indicator(spark: SparkSession, root: str, start: str = DEFAULT_START,
                     end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """Mean congestion of the period against the history's mean +- one sample deviation.

    The local curve is the period profile (null lengths dropped); the baseline
    curve is the profile over the whole history, where a bucket of only null
    lengths sums to 0.
    """
    base = segment_base(spark, root, 30, stored_base=stored_base).where(F.col("category") == CATEGORY_ALL)
    curves = profile.slot_totals(_curve_steps(_both_curves(base, start, end, False), []), ["curve"])
    out = curves.agg(*_indicator_aggs())
    return out.select(
        "mean_local", "mean_global", "std_global",
        (F.col("mean_global") - F.col("std_global")).alias("lower"),
        (F.col("mean_global") + F.col("std_global")).alias("upper"),
        _rel_change("mean_local", "mean_global").alias("rel_change"))


def street_period_indicator(spark: SparkSession, root: str, start: str = DEFAULT_START,
                            end: str | None = DEFAULT_END, stored_base: str | None = None) -> DataFrame:
    """The period indicator for every street with a base row in the period.

    A street's curves are its step-2 values.  Null lengths stay in the local
    branch only to show that the street was present; they add nothing to sums
    and means.
    """
    base = segment_base(spark, root, 30, stored_base=stored_base).where(F.col("category") == CATEGORY_ALL)
    means = _curve_steps(_both_curves(base, start, end, True), [])
    out = means.groupBy("new_street").agg(*_indicator_aggs())
    return out.where(F.col("n_local") > 0).select(
        "new_street", "mean_local", "mean_global", "std_global",
        _rel_change("mean_local", "mean_global").alias("rel_change"))


# --- baselines --------------------------------------------------------------------------

def baseline_build(spark: SparkSession, root: str) -> DataFrame:
    """5-minute baseline curves of both categories over the whole history, +-10 % bands."""
    return profile.baseline_curves(segment_base(spark, root, 5))


def baseline_by_daytype(spark: SparkSession, root: str) -> DataFrame:
    """5-minute baseline curves per category, built separately for business days and weekends."""
    base = segment_base(spark, root, 5).withColumn("weekday", tf.day_class(tf.weekday_number("bucket_us")))
    return profile.baseline_curves(base, ["category", "weekday"])


def scan_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Published baseline curves with slot labels normalised to 'HH:MM'."""
    slots = tables.read_table(spark, root, "baseline_slots")
    return slots.select("category", F.substring("time_hm", 1, 5).alias("time_hm"),
                        "mean", "mean_m10", "mean_p10")


def baseline_drift(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilt against published baseline, slot by slot (a tagged union, no join)."""
    built = baseline_build(spark, root).select(
        "category", "time_hm", F.col("mean").alias("built_mean"),
        F.lit(None).cast("double").alias("published_mean"))
    published = scan_baseline(spark, root).select(
        "category", "time_hm", F.lit(None).cast("double").alias("built_mean"),
        F.col("mean").alias("published_mean"))
    both = (built.unionByName(published).groupBy("category", "time_hm")
            .agg(F.max("built_mean").alias("built_mean"),
                 F.max("published_mean").alias("published_mean")))
    diff = F.col("built_mean") - F.col("published_mean")
    return both.select("category", "time_hm", "built_mean", "published_mean",
                       diff.alias("diff"),
                       F.when(F.col("published_mean") != 0,
                              F.try_divide(diff, F.col("published_mean"))).alias("rel_change"))


# --- validation against the observed slowness curve --------------------------------------

def observed_current(observed: DataFrame) -> DataFrame:
    """One current row per (obs_date, slot): the latest revision wins, even with a null km."""
    latest = F.max(F.struct("published_at", "km"))
    return (observed.groupBy("obs_date", "slot")
            .agg(latest.alias("l"), F.count("*").cast("int").alias("n_revisions"))
            .select("obs_date", "slot", F.col("l.km").alias("km"),
                    F.col("l.published_at").alias("published_at"), "n_revisions"))


def curve_pairs(spark: SparkSession, root: str, stored_base: str | None = None) -> DataFrame:
    """(obs_date, slot, observed, app): observed km with the app curve value (0 when absent)."""
    observed = observed_current(tables.read_table(spark, root, "observed_slowness")) \
        .where(F.col("km").isNotNull())
    app = day_curve(spark, root, stored_base).select(F.col("local_date").alias("obs_date"),
                                        F.col("time_hm").alias("slot"),
                                        F.col("length_km").alias("app"))
    return (observed.join(app, ["obs_date", "slot"], "left")
            .select("obs_date", "slot", F.col("km").alias("observed"),
                    F.coalesce("app", F.lit(0.0)).alias("app")))


def _pearson(x: str, y: str) -> F.Column:
    """Pearson correlation, null when a side is constant (no division by zero)."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def _corr_aggs():
    n = F.count("*")
    ok = (n >= 2) & (F.stddev_pop("app") > 0) & (F.stddev_pop("observed") > 0)
    return [n.alias("n_pairs"), F.when(ok, _pearson("app", "observed")).alias("corr")]


def curve_corr(spark: SparkSession, root: str, stored_base: str | None = None) -> DataFrame:
    """Pearson correlation of app and observed curves over all dates and slots."""
    return curve_pairs(spark, root, stored_base).agg(*_corr_aggs())


def daily_curve_corr(spark: SparkSession, root: str, stored_base: str | None = None) -> DataFrame:
    """Pearson correlation of app and observed curves per business day."""
    return curve_pairs(spark, root, stored_base).groupBy("obs_date").agg(*_corr_aggs())


def curve_calibration(spark: SparkSession, root: str, stored_base: str | None = None) -> DataFrame:
    """Least-squares fit observed = a + b * app, with its R^2."""
    n = F.count("*")
    ok = (n >= 2) & (F.var_pop("app") > 0)
    slope = F.try_divide(F.covar_pop("app", "observed"), F.var_pop("app"))
    intercept = F.avg("observed") - slope * F.avg("app")
    r2 = F.when(F.var_pop("observed") == 0, F.lit(1.0)).otherwise(F.pow(_pearson("app", "observed"), 2))
    return curve_pairs(spark, root, stored_base).agg(
        F.when(ok, intercept).alias("a"), F.when(ok, slope).alias("b"), F.when(ok, r2).alias("r2"),
        n.alias("n_pairs"))
