"""The command line runs a named query and writes it to a new folder."""

from __future__ import annotations

import pytest

from jamcurve.__main__ import _params, main, query_function
from jamcurve.plans import profiles


def test_params_and_query_lookup():
    assert _params(["start=2024-03-11", "top=5"]) == {"start": "2024-03-11", "top": 5}
    assert query_function("congestion_profile") is profiles.congestion_profile
    with pytest.raises(SystemExit):
        query_function("no_such_query")


def test_query_to_a_new_folder(spark, data_root, tmp_path):
    out = str(tmp_path / "peak")
    assert main(["query", "peak_bands", "--data", f"{data_root}/sf0.001", "--out", out]) == 0
    assert {r["band"] for r in spark.read.parquet(out).collect()} <= {"am", "pm", "off"}
    with pytest.raises(Exception):   # an existing folder is never replaced
        main(["query", "peak_bands", "--data", f"{data_root}/sf0.001", "--out", out])
