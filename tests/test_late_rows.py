"""Rows that land long after their publication, and texts that only start as GeoJSON."""

import datetime as dt

from conftest import jam, local, write_tables
from jamcurve.functions.geo import linestring_points
from jamcurve.sources.load_index import load_dates_with
from jamcurve.sources.tables import local_day_range, read_jams, read_jams_ranges


def test_row_landing_30_days_late_is_read(spark, tmp_path):
    root = write_tables(spark, tmp_path, jams=[jam(local("2024-03-12 08:00"), "A", 3, 10.0, load=dt.date(2024, 4, 11))])
    days = local_day_range("2024-03-12", "2024-03-12")
    assert read_jams(spark, root, *days).count() == 1
    assert read_jams_ranges(spark, root, [days]).count() == 1


def test_text_after_the_object_is_not_geojson(spark):
    # Deliberately corrupted texts, made up for the test.
    line = '{"type":"LineString","coordinates":[[1.0,2.0],[3.0,4.0]]}'
    texts = [line, line + "x", line + "}", line + "," + line, "[" + line + "]"]
    parsed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", linestring_points("t").isNotNull().alias("ok"))
    assert [r.ok for r in sorted(parsed.collect())] == [True, False, False, False, False]


def test_only_partitions_with_rows_of_the_period_are_read(spark, tmp_path):
    """Load dates 2024-03-12 to 2024-04-11, one row of 2024-03-12 landing 30 days late; then a further load."""
    rows = [jam(local(f"{day} 08:00"), "A", 3, 10.0) for day in ("2024-03-12", "2024-03-13", "2024-03-20", "2024-04-11")]
    rows.append(jam(local("2024-03-12 09:00"), "A", 3, 10.0, load=dt.date(2024, 4, 11)))
    path = f"{tmp_path}/jams.parquet"

    def land(rows):
        source = write_tables(spark, tmp_path / f"in{len(rows)}", jams=rows)
        spark.read.parquet(f"{source}/jams.parquet").write.mode("append").partitionBy("year", "month", "day").parquet(path)

    def read():
        days = [dt.date(2024, 3, 12), dt.date(2024, 3, 13)]  # the local day ends at 03:00 UTC of the next one
        return read_jams(spark, str(tmp_path), *local_day_range("2024-03-12", "2024-03-12")).count(), [d.strftime("%m-%d") for d in load_dates_with(spark, path, days)]

    land(rows)
    assert read() == (2, ["03-12", "03-13", "04-11"])
    land([jam(local("2024-03-12 10:00"), "A", 3, 10.0, load=dt.date(2024, 3, 20))])
    assert read() == (3, ["03-12", "03-13", "03-20", "04-11"])
