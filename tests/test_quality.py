"""Data-quality reports on hand-made jam rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from conftest import collect, jam, local, utc, write_tables
from jamcurve.plans import quality

ALIASES = [{"line_no": 1, "new_street": "AV A", "street": "Av. A"},
           {"line_no": 2, "new_street": "AV A", "street": "Av A"},
           {"line_no": 3, "new_street": "AV A NORTE", "street": "Av A"}]


def test_every_row_is_counted_under_its_first_failing_rule(spark, tmp_path):
    t = local("2024-03-12 08:00")
    rows = [jam(t, "Av. A", 2, 1.0, city=None),          # level first, even with a null city
            jam(t, "Av. A", None, 1.0),                    # level
            jam(t, "Av. A", 3, 1.0, city="Sao Paulo"),     # city
            jam(t, None, 4, 1.0),                          # null_street
            jam(t, "Av. B", 4, 1.0, line=None),            # unknown_street before null_geometry
            jam(t, "Av. A", 4, 1.0, line=None),            # null_geometry
            jam(t, "Av. A", 5, 1.0), jam(t, "Av. A", 5, 1.0), jam(t, "Av. A", 5, 1.0),   # kept + 2 repeats
            jam(t, "Av A", 3, 2.0)]                        # kept
    root = write_tables(spark, tmp_path, jams=rows, street_aliases=ALIASES)
    got = {r["reason"]: r["n_rows"] for r in collect(quality.jam_quality_report(spark, root))}
    assert got == {"level": 2, "city": 1, "null_street": 1, "unknown_street": 1, "null_geometry": 1,
                   "repeat": 2, "kept": 2}
    assert sum(got.values()) == len(rows)


def test_duplicate_report_counts_repeats_and_conflicts_per_day(spark, tmp_path):
    t = utc("2024-03-12 08:00")
    rows = [jam(t, "Av. A", 3, 1.0, line="G"), jam(t, "Av. A", 3, 1.0, line="G"),   # one repeat
            jam(t, "Av. A", 4, 1.0, line="G"),                                         # conflict on (t, G)
            jam(t, "Av. A", 3, 1.0, line=None), jam(t, "Av. A", 4, 1.0, line=None),    # null geometry: no conflict
            jam(t, "Av. A", 3, 1.0, line="H", load=dt.date(2024, 3, 13))]             # late row, own key
    root = write_tables(spark, tmp_path, jams=rows)
    got = collect(quality.duplicate_observation_report(spark, root))
    assert got == [{"event_date": dt.date(2024, 3, 12), "n_rows": 6, "n_repeats": 1, "n_conflicts": 1}]
    late = collect(quality.late_partition_rows(spark, root))
    assert late == [{"load_date": dt.date(2024, 3, 13), "event_date": dt.date(2024, 3, 12), "n_rows": 1}]


def test_alias_reports(spark, tmp_path):
    options = [("AV A", "São Paulo, BR"), ("AV A", "São Paulo, BR"), ("R Z", "São Paulo, BR"), ("AV A NORTE", "Quito, EC")]
    root = write_tables(spark, tmp_path, street_aliases=ALIASES, street_options=options)
    fan = collect(quality.alias_fanout_check(spark, root))
    assert fan == [{"street": "Av A", "n_names": 2, "new_streets": ["AV A", "AV A NORTE"]}]
    cover = {r["street"]: r["side"] for r in collect(quality.street_options_coverage(spark, root))}
    assert cover == {"AV A NORTE": "alias_only", "R Z": "options_only"}
    listed = collect(quality.street_option_list(spark, root), ["city", "pos"])
    assert [(r["city"], r["street"], r["pos"]) for r in listed] == [
        ("Quito, EC", "AV A NORTE", 1), ("São Paulo, BR", "AV A", 1), ("São Paulo, BR", "R Z", 2)]
