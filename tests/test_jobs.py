"""Stored-table jobs: idempotent reruns, arrival order, base refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import collect, jam, local, utc, write_tables
from jamcurve.jobs import base_load, observed
from jamcurve.plans import jobs, profiles
from jamcurve.plans.common import aliases


def test_older_revision_never_replaces_a_newer_one(spark, tmp_path):
    rows = [(dt.date(2024, 3, 4), "07:00", 100.0, utc("2024-03-05 10:00")),
            (dt.date(2024, 3, 4), "07:00", 120.0, utc("2024-03-06 10:00")),
            (dt.date(2024, 3, 4), "07:30", None, utc("2024-03-06 10:00")),
            (dt.date(2024, 3, 4), "07:30", 90.0, utc("2024-03-05 10:00"))]
    root = write_tables(spark, tmp_path / "in", observed_slowness=rows)
    revisions = spark.read.parquet(f"{root}/observed_slowness.parquet")
    store = str(tmp_path / "current")
    newest = revisions.where(F.col("published_at") >= utc("2024-03-06 00:00"))
    observed.upsert_observed(spark, store, newest)
    observed.upsert_observed(spark, store, revisions)
    observed.upsert_observed(spark, store, revisions)          # rerun changes nothing
    got = {r["slot"]: (r["km"], r["n_revisions"]) for r in collect(observed.read_current(spark, store))}
    assert got == {"07:00": (120.0, 2), "07:30": (None, 2)}


def test_incremental_refresh_in_any_order_equals_a_full_build(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    dims = aliases(spark, root)
    dates = jobs.load_dates(spark, root)
    path = str(tmp_path / "base")
    for group in (dates[2::3], dates[0::3], dates[1::3], dates[0::3]):
        base_load.refresh_base(spark, root, dims, path, group)
    stored = base_load.read_base(spark, path)
    full = profiles.base_30min(spark, root)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0


def test_range_load_rerun_is_idempotent(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    dims = aliases(spark, root)
    path = str(tmp_path / "base")
    base_load.load_base_range(spark, root, dims, path, "2024-03-11", "2024-03-17")
    first = base_load.read_base(spark, path).collect()
    base_load.load_base_range(spark, root, dims, path, "2024-03-11", "2024-03-17")
    assert sorted(map(tuple, first)) == sorted(map(tuple, base_load.read_base(spark, path).collect()))


def test_profiles_over_the_stored_base_equal_profiles_over_the_history(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    path = str(tmp_path / "base")
    base_load.refresh_base(spark, root, aliases(spark, root), path, jobs.load_dates(spark, root))
    for query, value in ((profiles.congestion_profile, "length_km"), (profiles.profile_cube, "length_km"),
                         (profiles.daily_peak, "mean_km")):
        direct = {tuple(v for k, v in r.items() if k != value): r[value] for r in collect(query(spark, root))}
        stored = {tuple(v for k, v in r.items() if k != value): r[value]
                  for r in collect(query(spark, root, stored_base=path))}
        assert direct.keys() == stored.keys()
        for k in direct:   # equal up to the order of floating-point additions
            assert stored[k] == pytest.approx(direct[k], rel=1e-9)


@pytest.mark.parametrize("days", [("2024-03-11", "2024-03-12"), ("2024-03-12", "2024-03-11")])
def test_days_loaded_in_any_order_keep_the_last_minutes_of_the_evening(spark, tmp_path, days):
    rows = [jam(local(t), "A", 3, 1000.0, line=t) for t in ("2024-03-11 12:00", "2024-03-11 23:50", "2024-03-12 00:05", "2024-03-12 12:00")]
    root = write_tables(spark, tmp_path, jams=rows, street_aliases=[{"street": "A", "new_street": "A", "line_no": 1}])
    path = str(tmp_path / "base")
    for day in days:
        base_load.load_base_range(spark, root, aliases(spark, root), path, day, day)
    stored = {(r["line_geojson"], r["bucket"]) for r in base_load.read_base(spark, path).where("category = '3-4-5'").collect()}
    midnight = dt.datetime(2024, 3, 12)
    assert stored == {("2024-03-11 12:00", dt.datetime(2024, 3, 11, 12)), ("2024-03-11 23:50", midnight),
                      ("2024-03-12 00:05", midnight), ("2024-03-12 12:00", dt.datetime(2024, 3, 12, 12))}


def test_range_load_leaves_the_next_range_partitions_alone(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    dims = aliases(spark, root)
    path = str(tmp_path / "base")
    base_load.load_base_range(spark, root, dims, path, "2024-03-18", "2024-03-24")
    later = base_load.read_base(spark, path).where(F.col("bucket") >= dt.datetime(2024, 3, 18)).collect()
    base_load.load_base_range(spark, root, dims, path, "2024-03-11", "2024-03-17")
    again = base_load.read_base(spark, path).where(F.col("bucket") >= dt.datetime(2024, 3, 18)).collect()
    assert sorted(map(tuple, later)) == sorted(map(tuple, again))


def test_indicators_and_maps_over_the_stored_base(spark, data_root, tmp_path):
    from jamcurve.plans import indicators, maps

    root = f"{data_root}/sf0.001"
    path = str(tmp_path / "base")
    base_load.refresh_base(spark, root, aliases(spark, root), path, jobs.load_dates(spark, root))
    for query in (indicators.period_indicator, indicators.curve_corr, maps.map_segments):
        direct = sorted(tuple(r) for r in query(spark, root).collect())
        stored = sorted(tuple(r) for r in query(spark, root, stored_base=path).collect())
        assert len(direct) == len(stored)
        for a, b in zip(direct, stored):
            for x, y in zip(a, b):
                assert (y == pytest.approx(x, rel=1e-9)) if isinstance(x, float) else x == y


def test_range_load_takes_the_buckets_of_its_dates(spark, tmp_path):
    """The last minutes before a range round into it, its own last minutes into the next one."""
    rows = [jam(local(t), "A", 3, 1000.0, line=t) for t in ("2024-03-10 23:50", "2024-03-11 12:00", "2024-03-12 23:50")]
    root = write_tables(spark, tmp_path, jams=rows, street_aliases=[{"street": "A", "new_street": "A", "line_no": 1}])
    got = base_load.load_base_range(spark, root, aliases(spark, root), str(tmp_path / "base"), "2024-03-11", "2024-03-12")
    assert {r["line_geojson"] for r in got.collect()} == {"2024-03-10 23:50", "2024-03-11 12:00"}


def test_emptied_dates_and_unfinished_writes(spark, tmp_path):
    root = write_tables(spark, tmp_path, jams=[jam(local("2024-03-11 12:00"), "A", 3, 1000.0)], street_aliases=[{"street": "A", "new_street": "A", "line_no": 1}])
    path, day = str(tmp_path / "base"), "2024-03-11"
    base_load.load_base_range(spark, root, aliases(spark, root), path, day, day)
    # A write that stopped half-way leaves files, but no marker.
    unfinished = base_load.read_base(spark, path).limit(0)
    unfinished.write.parquet(f"{path}/bucket_date={day}/v=9-unfinished")
    (tmp_path / "base" / f"bucket_date={day}" / "v=9-unfinished" / "_SUCCESS").unlink()
    assert base_load.read_base(spark, path).count() == 1
    nobody = spark.createDataFrame([], aliases(spark, root).schema)
    base_load.refresh_base(spark, root, nobody, path, jobs.load_dates(spark, root))
    assert base_load.read_base(spark, path).count() == 0
