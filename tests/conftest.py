"""Shared fixtures: one local Spark session, the test-data folder, small table writers."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from jamcurve import schemas
from jamcurve.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="jamcurve-tests", shuffle_partitions=4)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def utc(text: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS[.ffffff]]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def local(text: str) -> dt.datetime:
    """The UTC instant of a local (UTC-3) wall time."""
    return utc(text) + dt.timedelta(hours=3)


def jam(pub: dt.datetime, street: str | None, level: int | None, length: float | None,
        line: str | None = "L1", city: str | None = "São Paulo", uuid: int = 1,
        load: dt.date | None = None) -> dict:
    """One jams row with defaults for the columns a test does not care about."""
    load = load or pub.astimezone(dt.timezone.utc).date()
    return {"pub_utc_date": pub, "jam_uuid": uuid, "city": city, "street": street, "level": level,
            "length": length, "speed_kmh": 10.0, "delay_s": 30, "road_type": 1, "line_geojson": line,
            "year": load.year, "month": load.month, "day": load.day}


def write_tables(spark, root, **tables) -> str:
    """Write small tables (lists of dicts or tuples) as Parquet under ``root``; return it."""
    for name, rows in tables.items():
        schema = schemas.TABLES[name]
        if rows and isinstance(rows[0], dict):
            rows = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return str(root)


def collect(df, order=None) -> list[dict]:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    if order:
        rows.sort(key=lambda r: tuple((r[k] is None, r[k]) for k in order))
    return rows
