"""Heat map, forecast, feed gaps, alias drafts and the nightly rollover on small tables with known results."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pytest

from conftest import collect, jam, local, utc, write_tables
from test_feed import ALIASES, LINE1, doc, entry

from jamcurve.functions import tiles
from jamcurve.jobs import base_load, rollover
from jamcurve.plans import forecast, live, maps, rollout
from jamcurve.plans.common import aliases

NAMES = [{"street": s, "new_street": s, "line_no": i} for i, s in enumerate("AB")]


def on_map(lon, lat, zoom):
    return (lon + 180) / 360 * 2**zoom, (1 - math.log(math.tan(math.radians(lat)) + 1 / math.cos(math.radians(lat))) / math.pi) / 2 * 2**zoom


@pytest.mark.parametrize("line", [
    [(-46.61, -23.52), (-46.65, -23.55), (-46.60, -23.55)],
    [(-46.65, -23.55), (-46.65, -23.52)],
    [(0.0, 0.0), (0.02, 0.0), (0.02, 0.0), (-0.01, 0.01)],
    [(-46.65, -23.55)] * 3,
])
def test_line_shares_equal_those_of_many_points_along_the_line(spark, line):
    zoom, steps = 14, 20_000
    ends = [on_map(*p, zoom) for p in line]
    lengths = [math.dist(a, b) for a, b in zip(ends, ends[1:])]
    want = {}
    for (a, b), part in zip(zip(ends, ends[1:]), lengths):
        for i in range(steps):
            tile = tuple(math.floor(p + (q - p) * (i + 0.5) / steps) for p, q in zip(a, b))
            want[tile] = want.get(tile, 0) + (part / sum(lengths) if sum(lengths) else 1 / len(lengths)) / steps
    rows = spark.createDataFrame([(1, line)], "id int, points array<struct<lon: double, lat: double>>")
    got = {(r["x"], r["y"]): 0.0 for r in collect(tiles.line_shares(rows, zoom))}
    for r in collect(tiles.line_shares(rows, zoom)):
        got[r["x"], r["y"]] += r["share"]
    assert sum(got.values()) == pytest.approx(1)
    assert all(got.get(t, 0) == pytest.approx(want.get(t, 0), abs=1e-3) for t in got.keys() | want.keys())


def test_heat_map_leaves_out_lines_beyond_the_map(spark, tmp_path):
    line = '{"type":"LineString","coordinates":[[%s,%s],[-46.6,-23.5]]}'
    jams = [jam(local("2024-03-12 08:00"), "A", 3, 1000.0, line=text) for text in (line % (-46.6, -23.5), line % (-180, 0), line % (0, 85.5), "no line", "")]
    got = collect(maps.heatmap_tiles(spark, write_tables(spark, tmp_path, jams=jams, street_aliases=NAMES)), ["zoom"])
    x, y = on_map(-46.6, -23.5, 16)
    assert [(r["category"], r["weekday"], r["zoom"], r["x"], r["y"], r["km"]) for r in got] == [
        ("3-4-5", "BD", z, int(x) >> 16 - z, int(y) >> 16 - z, 1.0) for z in range(10, 17)]


def test_forecast_is_the_smoothed_mean_of_like_days(spark, tmp_path):
    past = [jam(local(t), "A", 3, 1000.0 * km, line=t) for t, km in (("2024-03-04 08:00", 4), ("2024-03-06 08:00", 6), ("2024-03-09 00:00", 8))]
    later = [jam(local(t), s, 3, 7000.0, line=t + s) for t, s in (("2024-03-10 23:50", "A"), ("2024-03-11 08:00", "B"))]
    found = []
    for name, jams in (("past", past), ("all", past + later)):
        root = write_tables(spark, tmp_path / name, jams=jams, street_aliases=NAMES)
        rows = collect(forecast.congestion_forecast(spark, root, "2024-03-11"))
        assert len(rows) == 2 * 336
        found.append({(r["new_street"], r["bucket"]): r["forecast_km"] for r in rows})
        actual = {(r["new_street"], str(r["bucket"])): r["actual_km"] for r in rows if r["actual_km"]}
    assert found[0] == found[1]
    assert actual == {("A", "2024-03-11 00:00:00"): 7.0, (None, "2024-03-11 00:00:00"): 7.0, (None, "2024-03-11 08:00:00"): 7.0}
    at = {t: found[0]["A", dt.datetime.fromisoformat(t)] for t in ("2024-03-12 07:30", "2024-03-15 08:00", "2024-03-15 09:00", "2024-03-17 00:00", "2024-03-17 23:30")}
    assert list(at.values()) == pytest.approx([0.5, 1.0, 0.0, 2.0, 1.0])


def test_gaps_of_a_zone_and_of_the_whole_feed(spark, tmp_path):
    ring = "0,0;1,0;1,1;0,0"
    docs = [(i, zone, utc("2024-04-22 20:00"), payload) for i, (zone, payload) in enumerate([
        ("Z1", doc("2024-04-22 11:00:00", [])), ("Z2", doc("2024-04-22 11:05:00", [])), ("Z2", "<html>"), ("Z1", doc("2024-04-22 11:20:00", []))])]
    root = write_tables(spark, tmp_path, feed_docs=docs, zones=[(z, "C", ring) for z in ("Z1", "Z2", "Z3")])
    got = [(r["zone"], f"{r['start_slot']:%H:%M}", f"{r['end_slot']:%H:%M}", r["n_slots"], r["n_partial"]) for r in collect(live.feed_gaps(spark, root), ["zone", "start_slot"])]
    assert got == [("Z1", "08:05", "08:15", 3, 1), ("Z2", "08:00", "08:00", 1, 1), ("Z2", "08:10", "08:20", 3, 1), ("Z3", "08:00", "08:20", 5, 3)]
    assert collect(live.feed_gaps(spark, write_tables(spark, tmp_path / "none", feed_docs=[docs[2]], zones=[("Z1", "C", ring)]))) == []


def test_drafted_names_ignore_accents_case_and_outer_spaces(spark, tmp_path):
    names = ["Av. São  João - Expressa", " av. SÃO joão - Local ", unicodedata.normalize("NFD", "Av. São João"), " . ", "R. Um-Dois"]
    jams = [jam(local("2024-03-12 08:00"), s, 3, None, city=c) for s in names for c in ("São Paulo", "SAO PAULO", "Osasco")]
    root = write_tables(spark, tmp_path, jams=jams, street_aliases=[{"street": names[0], "new_street": "X", "line_no": 1}])
    got = {(r["city_key"], r["street"]): (r["new_street"], r["n_rows"], r["listed_name"]) for r in collect(rollout.alias_draft(spark, root, str(tmp_path / "lines")))}
    want = dict(zip(names, ["AV SAO JOAO"] * 3 + [None, "R UM-DOIS"]))
    assert got == {(c, s): (n, k, "X" if c == "sao paulo" and s == names[0] else None) for s, n in want.items() if n for c, k in (("sao paulo", 2), ("osasco", 1))}
    assert spark.read.csv(str(tmp_path / "lines" / "city=osasco"), header=True).columns == ["new_street", "street"]


def test_rollover_after_a_stop_neither_loses_nor_repeats_rows(spark, tmp_path, monkeypatch):
    root = write_tables(spark, tmp_path, jams=[jam(local("2024-04-21 08:00"), "Av. A", 3, 1000.0)], street_aliases=ALIASES,
                        feed_docs=[(1, "Z1", utc("2024-04-22 18:00"), doc("2024-04-22 11:00:00", [entry(1, "Av. A", 4, 3000.0, LINE1)]))])
    store, docs, dims = str(tmp_path / "store"), live.feed_docs(spark, root), aliases(spark, root)
    rollover.refresh(spark, root, dims, store, spark.read.parquet(f"{root}/jams.parquet"))
    with monkeypatch.context() as broken:
        broken.setattr(rollover, "refresh", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            rollover.roll_over(spark, root, dims, docs, store)
    for _ in range(2):
        rollover.roll_over(spark, root, dims, docs, store)
        assert spark.read.parquet(f"{store}/jams").count() == 1
        assert {(r["category"], r["mean"]) for r in collect(rollover.read_curves(spark, store))} == {("3-4-5", 2.0), ("4-5", 3.0)}
        assert base_load.read_base(spark, f"{store}/base30").count() == 3


def test_refresh_reduces_the_observations_once_for_both_bases(spark, tmp_path, monkeypatch):
    # The second row rounds into the next day in the 30-minute base only.
    root = write_tables(spark, tmp_path, jams=[jam(local(t), "Av. A", 3, 1000.0) for t in ("2024-04-21 08:00", "2024-04-21 23:50")], street_aliases=ALIASES)
    calls, reduce = [], base_load.clean.dedup_observations
    monkeypatch.setattr(base_load.clean, "dedup_observations", lambda rows: calls.append(1) or reduce(rows))
    rollover.refresh(spark, root, aliases(spark, root), str(tmp_path / "store"), spark.read.parquet(f"{root}/jams.parquet"))
    assert len(calls) == 1
    for minutes, last in ((30, "04-22 00:00"), (5, "04-21 23:50")):
        assert [f"{r['bucket']:%m-%d %H:%M}" for r in collect(base_load.read_base(spark, f"{tmp_path}/store/base{minutes}"), ["bucket"])] == ["04-21 08:00", last]
