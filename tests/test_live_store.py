"""Five-minute sums kept up to date over landings in any order."""

import datetime as dt

from conftest import collect, utc, write_tables
from test_feed import ALIASES, LINE1, LINE2, doc, entry

from jamcurve.plans import live, streams
from jamcurve.plans.common import alias_streets
from jamcurve.streaming import live_store

SCHEMA = "doc_id long, zone string, received_at timestamp, payload string"


def test_late_documents_open_their_bucket_again(spark, tmp_path):
    streets = alias_streets(spark, write_tables(spark, tmp_path / "dims", street_aliases=ALIASES))
    landing, path = str(tmp_path / "landing"), str(tmp_path / "store")
    a, b = entry(1, "Av. A", 4, 300.0, LINE1), entry(2, "Av. B", 3, 200.0, LINE2)
    # Two publications, the first again from another zone and with a greater length, and one of the day before.
    steps = [([("2024-04-22 11:00:00", [a])], {("08:00", "Av. A"): (0.3, 1)}),
             ([("2024-04-22 11:05:00", [a, b])], {("08:00", "Av. A"): (0.3, 1), ("08:05", "Av. A"): (0.3, 1), ("08:05", "Av. B"): (0.2, 1)}),
             ([("2024-04-22 11:00:00", [{**a, "length": 500.0}, b]), ("2024-04-22 01:00:00", [a])],
              {("08:00", "Av. A"): (0.5, 1), ("08:00", "Av. B"): (0.2, 1), ("08:05", "Av. A"): (0.3, 1), ("08:05", "Av. B"): (0.2, 1)})]
    for n, (docs, want) in enumerate(steps):
        rows = [(10 * n + i, "Z1", utc("2024-04-23 00:00"), doc(end, jams)) for i, (end, jams) in enumerate(docs)]
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)
        for _ in range(2):  # the second run finds nothing new
            live_store.start_live_sums(spark, landing, streets, path, str(tmp_path / "checkpoint")).awaitTermination()
            today = live_store.read_live_sums(spark, path, [dt.date(2024, 4, 22)])
            got = {(str(dt.timedelta(microseconds=r.bucket_us % (86400 * 10**6)))[:-3].zfill(5), r.street): (r.length_km, r.n_jams) for r in today.collect()}
            assert got == want
    assert live_store.read_live_sums(spark, path).count() == 5
    assert not any("2024-04-21" in file for file in today.inputFiles())


def test_live_queries_take_in_new_documents(spark, tmp_path):
    landing = tmp_path / "feed_docs.parquet"
    root = write_tables(spark, tmp_path, street_aliases=ALIASES)
    for n, hour in enumerate(("11", "12")):
        one = (n, "Z1", utc("2024-04-22 13:00"), doc(f"2024-04-22 {hour}:00:00", [entry(1, "Av. A", 3 + n, 100.0, LINE1)]))
        spark.createDataFrame([one], SCHEMA).write.mode("append").parquet(str(landing))
        assert [r["time_hm"] for r in collect(live.live_profile(spark, root), ["time_hm"])] == ["08:00", "09:00"][:n + 1]
    assert streams.stream_5min(spark, root).count() == 2
    assert [r["time_hm"] for r in collect(live.live_category_profiles(spark, root, "2024-04-22").where("category = '4-5'"))] == ["09:00"]
