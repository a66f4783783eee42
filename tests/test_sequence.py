"""Running offsets computed slice by slice equal a plain per-group running sum."""

from __future__ import annotations

import random

from jamcurve.operators.sequence import running_offsets


def test_running_offsets_match_brute_force_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", f"k{i:05d}", rnd.randint(0, 9)) for i in range(3000)]
    rows += [(f"g{j}", f"k{i:03d}", rnd.randint(0, 5)) for j in range(40) for i in range(rnd.randint(1, 30))]
    rows += [("", "a", 3), ("é", "b", 0)]   # empty and accented group names
    df = spark.createDataFrame(rows, "grp string, key string, n long")
    got = {(r["grp"], r["key"]): r["offset"] for r in running_offsets(df, "grp", "key", "n", 8).collect()}
    want = {}
    for g in sorted({r[0] for r in rows}):
        total = 0
        for _, k, n in sorted(r for r in rows if r[0] == g):
            want[(g, k)] = total
            total += n
    assert got == want


def test_running_offsets_carry_over_arrow_batches(spark):
    rows = [("hot", f"k{i:05d}", 1 + i % 3) for i in range(2500)] + [("cold", "a", 5)]
    df = spark.createDataFrame(rows, "grp string, key string, n long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = {(r["grp"], r["key"]): r["offset"] for r in running_offsets(df, "grp", "key", "n", 3).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    total, want = 0, {}
    for _, k, n in sorted(r for r in rows if r[0] == "hot"):
        want[("hot", k)] = total
        total += n
    want[("cold", "a")] = 0
    assert got == want
