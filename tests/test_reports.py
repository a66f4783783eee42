"""Jam durations, alias repair, city rollout, alerts and dashboard periods on small tables with known results."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from conftest import collect, jam, local, utc, write_tables
from test_feed import ALIASES, LINE1, doc, entry

from jamcurve.functions import geo
from jamcurve.plans import dashboard, live, profiles, rollout
from jamcurve.plans.common import aliases
from jamcurve.sources import tables
from jamcurve.streaming import alerts


def test_gap_of_exactly_the_polling_interval_continues_a_stretch(spark, tmp_path):
    start = local("2024-03-12 08:00")
    at = [0, 300, 300, 600.000001, 900.5, 901]  # seconds; 0.000001 s too late after 300
    root = write_tables(spark, tmp_path, jams=[jam(start + dt.timedelta(seconds=s), "A", 3, 1.0) for s in at] + [jam(start, None, None, None, None, None, uuid=2)])
    got = {r["jam_uuid"]: (r["n_publications"], r["duration_s"], r["longest_stretch_s"]) for r in collect(profiles.jam_duration(spark, root))}
    assert got == {1: (5, 901.0, 300.0), 2: (1, 0.0, 0.0)}


def test_alias_repair_forgives_accents_case_and_spaces_only(spark, tmp_path):
    listed = [{"line_no": 5, "new_street": "AV SAO JOAO", "street": "Av. São João"}, {"line_no": 2, "new_street": "AV S JOAO", "street": "Av. Sao  João"},
              {"line_no": 3, "new_street": "R CAO", "street": "R. Cão"}]
    names = [" av. SÃO joão ", unicodedata.normalize("NFD", "Av. SÃO João"), "Av São João", "r. cao", "R. Cã"]
    root = write_tables(spark, tmp_path, street_aliases=listed, jams=[jam(local("2024-03-12 08:00"), s, 3, 1.0) for s in names + ["Av. São João"]])
    got = {r["street"]: (r["new_street"], r["line_no"], r["n_names"]) for r in collect(rollout.alias_repair(spark, root, str(tmp_path / "lines")))}
    assert got == {names[0]: ("AV S JOAO", 2, 2), names[1]: ("AV S JOAO", 2, 2), names[2]: (None, None, 0), names[3]: ("R CAO", 3, 1), names[4]: (None, None, 0)}
    written = spark.read.csv(str(tmp_path / "lines"), header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    assert {(r.new_street, r.street) for r in written.collect()} == {("AV S JOAO", names[0]), ("AV S JOAO", names[1]), ("R CAO", names[3])}


def test_spellings_of_a_city_are_one(spark, tmp_path):
    rows = [jam(local(f"2024-03-12 08:0{i}"), "A", 3, 1000.0, line=str(i), city=c) for i, c in enumerate(["São Paulo", "sao paulo ", unicodedata.normalize("NFD", "SÃO PAULO"), "Osasco"])]
    got = {r["city_key"]: (r["n_days"], r["n_streets"], r["peak_km"], r["peak_time_hm"]) for r in collect(rollout.city_rollout(spark, write_tables(spark, tmp_path, jams=rows)))}
    assert got == {"sao paulo": (1, 1, 3.0, "08:00"), "osasco": (1, 1, 1.0, "08:00")}


def test_later_documents_withdraw_an_alert(spark, tmp_path):
    """The same segment turns out to be reported for a street that is sorted higher, so the first one is not congested."""
    root = write_tables(spark, tmp_path, street_aliases=ALIASES)
    usual = spark.createDataFrame([("AV A", "08:00", "BD", 0.1, 0.05), ("AV B", "08:00", "BD", 9.0, 1.0)], "new_street string, time_hm string, weekday string, mean_km double, std_km double")
    found = []
    for n, street in enumerate(["Av. A", "Av. A", "Av. B"]):
        one = (n, "Z1", utc("2024-04-22 18:00"), doc("2024-04-22 11:00:00", [entry(n // 2, street, 4, 300.0, LINE1)]))
        spark.createDataFrame([one], "doc_id long, zone string, received_at timestamp, payload string").write.mode("append").parquet(str(tmp_path / "landing"))
        for _ in range(2):  # a restart adds and loses nothing
            alerts.start_street_km(spark, str(tmp_path / "landing"), aliases(spark, root), str(tmp_path / "km"), str(tmp_path / "checkpoint")).awaitTermination()
            found.append([(r["bucket"], r["new_street"], r["km"]) for r in collect(alerts.read_alerts(spark, str(tmp_path / "km"), usual))])
    alert = [(dt.datetime(2024, 4, 22, 8), "AV A", 0.3)]
    assert found == [alert] * 4 + [[]] * 2


def test_day_without_end_is_the_whole_day(spark, tmp_path):
    times = ["2024-03-10 23:50", "2024-03-11 12:00", "2024-03-11 23:40", "2024-03-11 23:50", "2024-03-12 12:00"]
    root = write_tables(spark, tmp_path, jams=[jam(local(t), "A", 3, 1000.0, line=t) for t in times], street_aliases=[{"street": "A", "new_street": "A", "line_no": 1}],
                        region_centers=[("São Paulo, BR", -23.0, -46.0, -23.5)])
    assert [r["time_hm"] for r in collect(profiles.congestion_profile(spark, root, "2024-03-11", None), ["time_hm"])] == ["00:00", "12:00", "23:30"]
    got = dashboard.dashboard_publish(spark, root, periods={"day": ("2024-03-11", None), "range": ("2024-03-11", "2024-03-12")})
    every = {r["period"]: (r["n_segments"], r["center_lat"]) for r in collect(got.where((F.col("day_type") == "ALL") & F.col("new_street").isNull()))}
    assert every == {"day": (3, -23.5), "range": (4, -23.5)}


def test_street_of_two_corridors_counts_in_both(spark, tmp_path):
    names = [{"street": s, "new_street": s, "line_no": i} for i, s in enumerate("AB")]
    root = write_tables(spark, tmp_path, jams=[jam(local("2024-03-12 08:00"), s, 3, 1000.0 * n, line=s) for n, s in ((1, "A"), (2, "B"))], street_aliases=names,
                        corridors=[("A", "X"), ("A", "X"), ("A", "Y"), ("B", "Y"), ("C", "Z")])
    assert {(r["corridor"], r["length_km"]) for r in collect(profiles.corridor_profile(spark, root))} == {("X", 1.0), ("Y", 3.0)}
    assert tables.read_table(spark, root, "corridors").count() == 5


def test_feed_lines_have_the_text_of_the_history(spark, data_root):
    root = f"{data_root}/sf0.01"
    points = geo.linestring_points("line_geojson").alias("points")
    history = tables.read_table(spark, root, "jams").select(F.col("line_geojson").alias("known"), points).where("points is not null").distinct()
    both = live.feed_to_jams(spark, root).select("line_geojson", points).distinct().join(history, "points")
    assert both.count() > 0 and both.where("known <> line_geojson").count() == 0
