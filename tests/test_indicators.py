"""Indicators and validation edge cases on hand-made rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import collect, jam, local, utc, write_tables
from jamcurve.plans import indicators, live

ALIASES = [{"line_no": 1, "new_street": "AV A", "street": "Av. A"}]


def test_zero_baseline_gives_no_relative_change(spark, tmp_path):
    rows = [jam(local("2024-03-12 08:00"), "Av. A", 3, 0.0, line="G")]
    root = write_tables(spark, tmp_path, jams=rows, street_aliases=ALIASES)
    got = collect(indicators.period_indicator(spark, root))
    assert got == [{"mean_local": 0.0, "mean_global": 0.0, "std_global": None, "lower": None,
                    "upper": None, "rel_change": None}]
    per_street = collect(indicators.street_period_indicator(spark, root))
    assert per_street == [{"new_street": "AV A", "mean_local": 0.0, "mean_global": 0.0, "std_global": None,
                           "rel_change": None}]


def test_indicator_rounds_half_to_even(spark, tmp_path):
    # local curve: one slot of 0.125 km -> 0.12; baseline adds a bucket outside the period
    rows = [jam(local("2024-03-12 08:00"), "Av. A", 3, 125.0, line="G"),
            jam(local("2024-02-12 09:00"), "Av. A", 3, 375.0, line="G")]
    root = write_tables(spark, tmp_path, jams=rows, street_aliases=ALIASES)
    got = collect(indicators.period_indicator(spark, root))[0]
    assert got["mean_local"] == 0.12
    assert got["mean_global"] == 0.25          # slots 08:00 (0.125) and 09:00 (0.375)
    assert got["std_global"] == 0.18           # sample std 0.1767...
    assert got["rel_change"] == pytest.approx((0.12 - 0.25) / 0.25)


def test_calibration_and_correlation_need_a_varying_app_curve(spark, tmp_path):
    observed = [(dt.date(2024, 3, 12), "08:00", 100.0, utc("2024-03-13 10:00")),
                (dt.date(2024, 3, 12), "08:30", 120.0, utc("2024-03-13 10:00"))]
    rows = [jam(local("2024-03-20 08:00"), "Av. A", 3, 500.0, line="G")]   # no app km on 2024-03-12
    root = write_tables(spark, tmp_path, jams=rows, street_aliases=ALIASES, observed_slowness=observed)
    assert collect(indicators.curve_corr(spark, root)) == [{"n_pairs": 2, "corr": None}]
    assert collect(indicators.curve_calibration(spark, root)) == [{"a": None, "b": None, "r2": None, "n_pairs": 2}]


def test_live_indicator_has_no_row_without_live_data(spark, tmp_path):
    doc = json.dumps({"jams": [], "endTime": "2024-04-22 11:26:00:000"})
    slots = [("3-4-5", "08:25", 10.0, 9.0, 11.0)]
    root = write_tables(spark, tmp_path, feed_docs=[(1, "Z1", utc("2024-04-22 11:26:05"), doc)],
                        street_aliases=ALIASES, baseline_slots=slots)
    assert collect(live.live_indicator(spark, root)) == []
    view = collect(live.live_vs_baseline(spark, root))
    assert view == [{"time_hm": "08:25", "live_km": None, "mean": 10.0, "mean_m10": 9.0, "mean_p10": 11.0}]
