"""Cleaning, deduplication, base rows and the three-step profile on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import collect, jam, local, write_tables
from jamcurve.plans import blocks, indicators, profiles

# A made-up alias file: two plain streets, one raw street with two names, one repeated line.
ALIASES = [
    {"line_no": 1, "new_street": "AV A", "street": "Av. A"},
    {"line_no": 2, "new_street": "AV B", "street": "Av. B"},
    {"line_no": 3, "new_street": "R C", "street": "R. C"},
    {"line_no": 4, "new_street": "R C NORTE", "street": "R. C"},   # fan-out street
    {"line_no": 5, "new_street": "AV A", "street": "Av. A"},       # repeated pair
]


@pytest.fixture()
def root(tmp_path):
    return tmp_path


def test_known_streets_keeps_repeats_and_drops_dirty_rows(spark, root):
    t = local("2024-03-12 08:00")
    rows = [jam(t, "Av. A", 3, 100.0), jam(t, "Av. A", 3, 100.0),           # repeated row stays twice
            jam(t, "Av. A ", 3, 100.0), jam(t, "AV. A", 3, 100.0),          # trailing space, case
            jam(t, None, 4, 100.0), jam(t, "Av. A", 2, 100.0), jam(t, "Av. A", None, 1.0),
            # unaccented and decomposed (NFD) spellings of the city are not the loader's city
            jam(t, "Av. A", 5, 1.0, city="Sao Paulo"), jam(t, "Av. A", 5, 1.0, city="Sa\u0303o Paulo"),
            jam(t, "R. C", 4, 50.0)]
    write_tables(spark, root, jams=rows, street_aliases=ALIASES)
    got = collect(blocks.known_streets(spark, str(root)))
    assert sorted(r["street"] for r in got) == ["Av. A", "Av. A", "R. C"]


def test_alias_fan_out_collapses_to_the_first_alias_line(spark, root):
    t = local("2024-03-12 08:00")
    write_tables(spark, root, jams=[jam(t, "R. C", 4, 500.0)], street_aliases=ALIASES)
    mapped = collect(blocks.map_streets(spark, str(root)), ["line_no"])
    assert [r["new_street"] for r in mapped] == ["R C", "R C NORTE"]
    deduped = collect(blocks.dedup_jams(spark, str(root)))
    assert [(r["new_street"], r["line_no"]) for r in deduped] == [("R C", 3)]
    alias_map = {r["street"]: r for r in collect(blocks.street_alias_map(spark, str(root)))}
    assert alias_map["R. C"]["n_aliases"] == 2 and alias_map["Av. A"]["n_aliases"] == 1
    assert alias_map["Av. A"]["line_no"] == 1


def test_dedup_prefers_the_greatest_street_before_the_level(spark, root):
    t = local("2024-03-12 08:00")
    write_tables(spark, root, jams=[jam(t, "Av. A", 5, 100.0, line="G"), jam(t, "Av. B", 3, 200.0, line="G"),
                                    jam(t, "Av. B", 4, None, line="G"), jam(t, "R. C", 3, 1.0, line=None)],
                 street_aliases=ALIASES)
    got = collect(blocks.dedup_jams(spark, str(root)))
    assert [(r["street"], r["level"], r["length"]) for r in got] == [("Av. B", 4, None)]


def test_base_mean_ignores_nulls_and_all_null_mean_is_null(spark, root):
    rows = [jam(local("2024-03-12 08:00"), "Av. A", 4, 1000.0, line="G"),
            jam(local("2024-03-12 08:01"), "Av. A", 3, None, line="G"),
            jam(local("2024-03-12 08:02"), "Av. A", 3, 3000.0, line="G"),
            jam(local("2024-03-12 09:00"), "Av. B", 3, None, line="H")]
    write_tables(spark, root, jams=rows, street_aliases=ALIASES)
    base = {(r["category"], r["new_street"]): r["length_km"]
            for r in collect(profiles.base_30min(spark, str(root)))}
    assert base[("3-4-5", "AV A")] == pytest.approx(2.0)
    assert base[("4-5", "AV A")] == pytest.approx(1.0)
    assert base[("3-4-5", "AV B")] is None
    assert ("4-5", "AV B") not in base


def test_street_mean_counts_only_days_the_street_was_present(spark, root):
    # A street congested on one of three days at 08:00 with 6 km: typical value 6, not 2.
    rows = [jam(local("2024-03-12 08:00"), "Av. A", 3, 6000.0, line="G"),
            jam(local("2024-03-13 08:00"), "Av. B", 3, 1000.0, line="H"),
            jam(local("2024-03-14 08:00"), "Av. B", 3, 3000.0, line="H")]
    write_tables(spark, root, jams=rows, street_aliases=ALIASES)
    means = {(r["time_hm"], r["new_street"]): r["length_km"]
             for r in collect(profiles.street_slot_mean(spark, str(root)))}
    assert means[("08:00", "AV A")] == pytest.approx(6.0)
    assert means[("08:00", "AV B")] == pytest.approx(2.0)
    prof = {r["time_hm"]: r["length_km"] for r in collect(profiles.congestion_profile(spark, str(root)))}
    assert prof == {"08:00": pytest.approx(8.0)}


def test_explicit_end_date_keeps_only_its_midnight_bucket(spark, root):
    rows = [jam(local("2024-03-25 00:10"), "Av. A", 3, 1000.0, line="G"),
            jam(local("2024-03-25 08:00"), "Av. A", 3, 1000.0, line="H"),
            jam(local("2024-03-10 23:50"), "Av. A", 3, 1000.0, line="I"),
            jam(local("2024-03-10 23:40"), "Av. A", 3, 1000.0, line="J")]
    write_tables(spark, root, jams=rows, street_aliases=ALIASES)
    buckets = {r["bucket"] for r in collect(profiles.street_bucket_sum(spark, str(root)))}
    assert buckets == {dt.datetime(2024, 3, 25, 0, 0), dt.datetime(2024, 3, 11, 0, 0)}


def test_late_rows_in_a_later_load_partition_are_scanned(spark, root):
    t = local("2024-03-12 08:00")
    late = jam(t, "Av. A", 3, 1000.0, load=dt.date(2024, 3, 14))
    too_early = jam(local("2024-03-10 12:00"), "Av. A", 3, 1000.0)
    write_tables(spark, root, jams=[late, too_early], street_aliases=ALIASES)
    assert len(collect(blocks.scan_jams(spark, str(root)))) == 1


def test_profile_laws_on_sample_data(spark, data_root):
    root = f"{data_root}/sf0.001"
    prof = {r["time_hm"]: r["length_km"] for r in collect(profiles.congestion_profile(spark, root))}
    by_street = {}
    for r in collect(profiles.street_slot_mean(spark, root)):
        by_street[r["time_hm"]] = by_street.get(r["time_hm"], 0.0) + r["length_km"]
    assert prof.keys() == by_street.keys()
    for k in prof:
        assert prof[k] == pytest.approx(by_street[k])
    cube = collect(profiles.profile_cube(spark, root))
    all_slice = {r["time_hm"]: r["length_km"] for r in cube
                 if r["category"] == "3-4-5" and r["day_type"] == "ALL" and r["new_street"] is None}
    assert all_slice.keys() == prof.keys()
    for k in prof:
        assert all_slice[k] == pytest.approx(prof[k])
    daytype = collect(profiles.profile_daytype(spark, root))
    for cls in ("BD", "FD"):
        want = {r["time_hm"]: r["length_km"] for r in daytype if r["weekday"] == cls}
        got = {r["time_hm"]: r["length_km"] for r in cube
               if r["category"] == "3-4-5" and r["day_type"] == cls and r["new_street"] is None}
        assert got == pytest.approx(want)


def test_baseline_bands_are_ordered(spark, data_root):
    rows = collect(indicators.baseline_build(spark, f"{data_root}/sf0.001"))
    assert rows
    assert all(r["mean_m10"] <= r["mean"] <= r["mean_p10"] for r in rows)


def test_partitioned_jam_layout_is_pruned_and_gives_the_same_profile(spark, data_root, tmp_path):
    from jamcurve.sources import tables

    src = f"{data_root}/sf0.001"
    dst = str(tmp_path)
    tables.read_table(spark, src, "jams").write.partitionBy("year", "month", "day").parquet(f"{dst}/jams.parquet")
    tables.read_table(spark, src, "street_aliases").write.parquet(f"{dst}/street_aliases.parquet")
    df = profiles.congestion_profile(spark, dst)
    scan_filters = df._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [" in scan_filters and "make_date(year" in scan_filters
    got = {r["time_hm"]: r["length_km"] for r in collect(df)}
    want = {r["time_hm"]: r["length_km"] for r in collect(profiles.congestion_profile(spark, src))}
    assert got == pytest.approx(want)


def test_a_date_range_over_a_month_end_keeps_all_its_days(spark, root):
    rows = [jam(local(f"{d} 12:00"), "Av. A", 3, 1000.0, line=f"G{i}")
            for i, d in enumerate(["2024-03-30", "2024-03-31", "2024-04-01", "2024-04-02", "2024-04-03"])]
    write_tables(spark, root, jams=rows, street_aliases=ALIASES)
    got = collect(blocks.scan_jams(spark, str(root), "2024-03-30", "2024-04-02"))
    assert sorted(r["line_geojson"] for r in got) == ["G0", "G1", "G2", "G3"]


def test_reading_several_day_ranges_keeps_late_rows_and_nothing_else(spark, root):
    from jamcurve.functions import timefn as tf
    from jamcurve.sources import tables

    rows = [jam(local("2024-03-12 10:00"), "Av. A", 3, 1.0, line="in1"),
            jam(local("2024-03-12 10:00"), "Av. A", 3, 1.0, line="late", load=dt.date(2024, 3, 14)),
            jam(local("2024-03-20 23:50"), "Av. A", 3, 1.0, line="in2"),
            jam(local("2024-03-16 12:00"), "Av. A", 3, 1.0, line="out")]
    write_tables(spark, root, jams=rows, street_aliases=ALIASES)
    day = tf.MICROS_PER_DAY
    ranges = [(tf.day_start_micros("2024-03-12"), tf.day_start_micros("2024-03-12") + day - 1),
              (tf.day_start_micros("2024-03-20"), tf.day_start_micros("2024-03-20") + day - 1),
              (tf.day_start_micros("2024-03-20") + day // 2, tf.day_start_micros("2024-03-21"))]
    got = sorted(r["line_geojson"] for r in collect(tables.read_jams_ranges(spark, str(root), ranges)))
    assert got == ["in1", "in2", "late"]
    assert collect(tables.read_jams_ranges(spark, str(root), [])) == []
