"""Feed documents: quarantine, flattening, stream equals batch, restarts, snapshots."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from conftest import collect, utc, write_tables
from jamcurve.operators.live import snapshot_entries
from jamcurve.plans import live
from jamcurve.plans.common import alias_streets
from jamcurve.sources import feed
from jamcurve.streaming import recorder

ALIASES = [{"line_no": 1, "new_street": "AV A", "street": "Av. A"},
           {"line_no": 2, "new_street": "AV B", "street": "Av. B"}]


def doc(end: str, jams: list[dict]) -> str:
    """A feed document as the feed writes it (made up for the test)."""
    return json.dumps({"alerts": [], "jams": jams, "endTime": end + ":000", "startTime": end + ":000"})


def entry(uuid, street, level, length, pts, city="São Paulo"):
    return {"uuid": uuid, "city": city, "street": street, "level": level, "length": length,
            "line": [{"x": x, "y": y} for x, y in pts]}


LINE1 = [(-46.60, -23.50), (-46.61, -23.51)]
LINE2 = [(-46.70, -23.60), (-46.71, -23.61)]


def feed_rows():
    e1 = entry(9007199254740993, "Av. A", 4, 300.0, LINE1)
    e2 = entry(9007199254740994, "Av. B", 3, 200.0, LINE2)
    e3 = entry(3, "Unknown St", 5, 100.0, LINE2)
    return [
        (1, "Z1", utc("2024-04-22 11:26:05"), doc("2024-04-22 11:26:00", [e1, e2, e3])),
        (2, "Z2", utc("2024-04-22 11:26:07"), doc("2024-04-22 11:26:00", [e1])),       # zone overlap
        (2, "Z2", utc("2024-04-22 11:26:07"), doc("2024-04-22 11:26:00", [e1])),       # landed twice
        (3, "Z1", utc("2024-04-22 14:00:00"), doc("2024-04-22 11:30:00", [e2])),       # 2.5 h late
        (4, "Z1", utc("2024-04-22 11:40:00"), '{"jams":[{"uuid":1'),                   # cut off
        (5, "Z1", utc("2024-04-22 11:41:00"), "<html>error</html>"),
        (6, "Z1", utc("2024-04-22 11:42:00"), json.dumps({"jams": []})),
        (7, "Z1", utc("2024-04-22 11:43:00"), json.dumps({"endTime": "2024-04-22 11:43:00:000"})),
        (8, "Z1", utc("2024-04-22 11:44:00"), json.dumps({"endTime": "2024-02-30 11:43:00:000", "jams": []})),
    ]


@pytest.fixture()
def root(spark, tmp_path):
    return write_tables(spark, tmp_path, feed_docs=feed_rows(), street_aliases=ALIASES)


def test_quarantine_reasons(spark, root):
    got = {r["doc_id"]: r["reason"] for r in collect(live.feed_quarantine(spark, root))}
    assert got == {4: "unparseable", 5: "unparseable", 6: "no_end_time", 7: "no_jams", 8: "no_end_time"}


def test_quarantine_is_strict(spark):
    """Nothing may follow the document, and jams must be an array (texts are made up for the test)."""
    good = doc("2024-04-22 11:00:00", [])
    full = doc("2024-04-22 11:00:00", [{"uuid": 1, "line": [{"x": -46.6, "y": -23.5}]}, None])
    texts = {good: None, full: None, f" {good}\n": None, good + "x": "unparseable", good + "}": "unparseable", good + "]": "unparseable",
             good + "," + good: "unparseable", good + good: "unparseable", f"[{good}]": "unparseable", "": "unparseable",
             good.replace('"jams": []', '"jams": "[1]"'): "no_jams", good.replace('"jams": []', '"jams": {}'): "no_jams",
             good.replace('"jams": []', '"jams": null'): "no_jams"}
    rows = spark.createDataFrame([(t,) for t in texts], "payload string")
    assert {r[0]: r[1] for r in rows.select("payload", feed.quarantine_reason("payload")).collect()} == texts


def test_union_zones_counts_each_zone_document_once(spark, root):
    rows = collect(live.union_zones(spark, root))
    assert len(rows) == 5
    overlap = collect(live.stream_zone_overlap(spark, root))
    assert [(r["jam_uuid"], r["zones"]) for r in overlap] == [(9007199254740993, ["Z1", "Z2"])]


def test_stream_equals_batch_and_restart_adds_nothing(spark, root, tmp_path):
    streets = alias_streets(spark, root)
    feed_path = f"{root}/feed_docs.parquet"
    log, chk = str(tmp_path / "dedup"), str(tmp_path / "dedup-chk")
    recorder.start_live_dedup(spark, feed_path, streets, log, chk).awaitTermination()
    first = collect(recorder.read_live_dedup(spark, log), ["ts_us", "street"])
    recorder.start_live_dedup(spark, feed_path, streets, log, chk).awaitTermination()
    again = collect(recorder.read_live_dedup(spark, log), ["ts_us", "street"])
    batch = live.feed.dedup_live(live.live_rows(spark, root))
    want = collect(batch.select("ts_us", "street", "line", "level", "length"), ["ts_us", "street"])
    assert first == again == want
    assert len(want) == 3


def test_five_minute_sums_stream_equals_batch(spark, root, tmp_path):
    streets = alias_streets(spark, root)
    log, chk = str(tmp_path / "sums"), str(tmp_path / "sums-chk")
    recorder.start_live_dedup(spark, f"{root}/feed_docs.parquet", streets, log, chk).awaitTermination()
    got = {(r["bucket5"], r["street"]): (r["length_km"], r["n_jams"])
           for r in collect(recorder.read_street_5min(spark, log))}
    assert got == {(dt.datetime(2024, 4, 22, 8, 25), "Av. A"): (0.3, 1),
                   (dt.datetime(2024, 4, 22, 8, 25), "Av. B"): (0.2, 1),
                   (dt.datetime(2024, 4, 22, 8, 30), "Av. B"): (0.2, 1)}


def test_on_time_sums_leave_late_documents_out(spark, root, tmp_path):
    streets = alias_streets(spark, root)
    log, chk = str(tmp_path / "ontime"), str(tmp_path / "ontime-chk")
    recorder.start_live_dedup(spark, f"{root}/feed_docs.parquet", streets, log, chk,
                               on_time_only=True).awaitTermination()
    keys = {(r["bucket5"], r["street"]) for r in collect(recorder.read_street_5min(spark, log))}
    assert (dt.datetime(2024, 4, 22, 8, 30), "Av. B") not in keys
    late_out, late_chk = str(tmp_path / "late"), str(tmp_path / "late-chk")
    recorder.start_late_doc_log(spark, f"{root}/feed_docs.parquet", late_out, late_chk).awaitTermination()
    assert [r["doc_id"] for r in collect(spark.read.parquet(late_out))] == [3]


def test_recorder_keeps_the_newest_snapshot(spark, root, tmp_path):
    streets = alias_streets(spark, root)
    paths = {k: str(tmp_path / k) for k in ("log", "snap", "quarantine", "chk")}
    recorder.start_recorder(spark, f"{root}/feed_docs.parquet", streets, paths["log"], paths["snap"],
                            paths["quarantine"], paths["chk"]).awaitTermination()
    snap = collect(recorder.read_snapshot(spark, paths["snap"]))
    assert {r["ts_local"] for r in snap} == {dt.datetime(2024, 4, 22, 8, 30)}
    # An older publication landing afterwards does not replace the snapshot.
    older = tmp_path / "older"
    write_tables(spark, older, feed_docs=[(9, "Z1", utc("2024-04-22 15:00:00"),
                                           doc("2024-04-22 10:00:00", [entry(7, "Av. A", 5, 1.0, LINE1)]))],
                 street_aliases=ALIASES)
    older_docs = live.feed_docs(spark, str(older))
    recorder._refresh_snapshot(spark, older_docs, snapshot_entries(live.live_rows(spark, str(older)), older_docs),
                               paths["snap"])
    assert collect(recorder.read_snapshot(spark, paths["snap"])) == snap
    log_rows = collect(recorder.read_live_log(spark, paths["log"]))
    assert len(log_rows) == 3
    quarantined = spark.read.parquet(paths["quarantine"]).select("doc_id").distinct().count()
    assert quarantined == 5


def test_feed_to_jams_formats_geometry(spark, root):
    rows = collect(live.feed_to_jams(spark, root), ["jam_uuid"])
    big = [r for r in rows if r["jam_uuid"] == 9007199254740993]
    assert len(big) == 1
    assert big[0]["line_geojson"] == '{"type":"LineString","coordinates":[[-46.600000,-23.500000],[-46.610000,-23.510000]]}'
    assert (big[0]["year"], big[0]["month"], big[0]["day"]) == (2024, 4, 22)


def test_feed_append_skips_documents_and_jams_already_stored(spark, root, tmp_path):
    from jamcurve.jobs.feed_append import append_feed

    target, ledger = str(tmp_path / "jams"), str(tmp_path / "ledger")
    docs = live.feed_docs(spark, root)
    append_feed(spark, docs, live.feed_jam_rows, target, ledger)
    first = spark.read.parquet(target).count()
    append_feed(spark, docs, live.feed_jam_rows, target, ledger)          # rerun
    refetch = write_tables(spark, tmp_path / "refetch", feed_docs=[
        (100, "Z3", utc("2024-04-22 11:27:00"), feed_rows()[0][3])])      # same document, new id
    append_feed(spark, live.feed_docs(spark, refetch), live.feed_jam_rows, target, ledger)
    stored = spark.read.parquet(target)
    assert stored.count() == first == 4
    assert stored.select("pub_utc_date", "jam_uuid").distinct().count() == 4


def test_streams_over_two_landings_equal_the_batch_over_both(spark, tmp_path):
    """Documents land in two files; each run of the streams picks up only the new file."""
    landing = tmp_path / "landing"
    rows = feed_rows()
    aliases_root = write_tables(spark, tmp_path / "dims", street_aliases=ALIASES)
    streets = alias_streets(spark, aliases_root)
    schema = "doc_id long, zone string, received_at timestamp, payload string"
    spark.createDataFrame(rows[:2], schema).write.parquet(str(landing / "part1"))
    paths = {k: str(tmp_path / k) for k in ("dedup", "dedup_chk", "sums", "sums_chk", "log", "snap", "q", "rec_chk",
                                            "feed", "feed_chk")}

    def run_all():
        src = str(landing) + "/*"
        recorder.start_feed_stream(spark, src, streets, paths["feed"], paths["feed_chk"]).awaitTermination()
        recorder.start_live_dedup(spark, src, streets, paths["dedup"], paths["dedup_chk"]).awaitTermination()
        recorder.start_live_dedup(spark, src, streets, paths["sums"], paths["sums_chk"]).awaitTermination()
        recorder.start_recorder(spark, src, streets, paths["log"], paths["snap"], paths["q"],
                                paths["rec_chk"]).awaitTermination()

    run_all()
    spark.createDataFrame(rows[2:], schema).write.parquet(str(landing / "part2"))
    run_all()
    both = write_tables(spark, tmp_path / "both", feed_docs=rows, street_aliases=ALIASES)
    want = collect(live.feed.dedup_live(live.live_rows(spark, both)).select("ts_us", "street", "level", "length"),
                   ["ts_us", "street"])
    got = collect(recorder.read_live_dedup(spark, paths["dedup"]).select("ts_us", "street", "level", "length"),
                  ["ts_us", "street"])
    assert got == want
    sums = {(r["bucket5"], r["street"]): r["n_jams"] for r in collect(recorder.read_street_5min(spark, paths["sums"]))}
    assert sums == {(dt.datetime(2024, 4, 22, 8, 25), "Av. A"): 1, (dt.datetime(2024, 4, 22, 8, 25), "Av. B"): 1,
                    (dt.datetime(2024, 4, 22, 8, 30), "Av. B"): 1}
    assert len(collect(recorder.read_live_log(spark, paths["log"]))) == len(want)
    snap = collect(recorder.read_snapshot(spark, paths["snap"]))
    assert {r["ts_local"] for r in snap} == {dt.datetime(2024, 4, 22, 8, 30)}
    flat = recorder.read_feed_entries(spark, paths["feed"])
    assert flat.count() == flat.select("doc_id", "idx").distinct().count() == 4
    batch_snap = collect(live.live_map_snapshot(spark, both), ["jam_uuid", "pos"])
    assert collect(recorder.read_snapshot(spark, paths["snap"]), ["jam_uuid", "pos"]) == batch_snap


def test_streams_keep_documents_of_any_age_and_after_a_new_checkpoint(spark, tmp_path):
    """Documents land newest first, the last one ten hours older; then the streams start anew on a second folder."""
    streets = alias_streets(spark, write_tables(spark, tmp_path / "dims", street_aliases=ALIASES))
    schema = "doc_id long, zone string, received_at timestamp, payload string"
    feed_log, log, live_log = (str(tmp_path / k) for k in ("feed", "dedup", "live"))
    hours = ["20", "15", "10", "09"]
    for n, hour in enumerate(hours):
        one = (n, "Z1", utc(f"2024-04-22 {hour}:10:00"), doc(f"2024-04-22 {hour}:00:00", [entry(n, "Av. A", 4, 100.0, LINE1)]))
        part = "second" if n == 3 else "first"
        spark.createDataFrame([one], schema).write.parquet(str(tmp_path / part / str(n)))
        src = str(tmp_path / part) + "/*"
        recorder.start_feed_stream(spark, src, streets, feed_log, str(tmp_path / f"{part}-a")).awaitTermination()
        recorder.start_live_dedup(spark, src, streets, log, str(tmp_path / f"{part}-b")).awaitTermination()
        recorder.start_recorder(spark, src, streets, live_log, str(tmp_path / "snap"), str(tmp_path / "bad"),
                                str(tmp_path / f"{part}-c")).awaitTermination()
    assert sorted(r["doc_id"] for r in recorder.read_feed_entries(spark, feed_log).collect()) == [0, 1, 2, 3]
    assert recorder.read_live_dedup(spark, log).count() == 4
    assert [r["length_km"] for r in recorder.read_street_5min(spark, log).collect()] == [0.1] * 4
    assert recorder.read_live_log(spark, live_log).count() == 4
