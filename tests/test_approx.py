"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import collect
from jamcurve.plans import blocks, profiles
from jamcurve.plans.common import deduplicated


def test_slot_quantiles_are_members_within_rank_error(spark, data_root):
    root = f"{data_root}/sf0.01"
    curve = collect(profiles.profile_all_days(spark, root))
    by_slot = {}
    for r in curve:
        by_slot.setdefault(r["time_hm"], []).append(r["length_km"])
    for r in collect(profiles.slot_km_quantiles(spark, root)):
        values = sorted(by_slot[r["time_hm"]])
        n = len(values)
        assert r["n_days"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert v in values
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_distinct_segments_within_five_percent(spark, data_root):
    root = f"{data_root}/sf0.01"
    exact = {r["new_street"]: r["n"] for r in collect(
        deduplicated(spark, root).groupBy("new_street").agg(F.countDistinct("line_geojson").alias("n")))}
    approx = {r["new_street"]: r["n_segments"] for r in collect(blocks.distinct_segments_approx(spark, root))}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
