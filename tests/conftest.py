"""Shared fixtures: a local Spark session, table folders, and small hand-built tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedlens.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("feedlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feedlens-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def workdir():
    return tempfile.mkdtemp(prefix="feedlens-test-")


def raw_row(
    *, umid=None, name=None, arm=None, content_id=None, page=None, duration=None, pkg="1.0.7",
    stat="2018070210", imei=None, ios=None, time=None, rate=None, position=None,
):
    """One raw event row; None leaves the map key out."""
    platform = {k: v for k, v in (("_umid_", umid), ("_imei_", imei), ("_ios_uuid_", ios)) if v is not None}
    infos = {k: v for k, v in (("_name_", name), ("_time_", time)) if v is not None}
    values = {
        k: v
        for k, v in (
            ("content_id", content_id), ("algoVersion", arm), ("page_name", page),
            ("duration", duration), ("rate", rate), ("position", position),
        )
        if v is not None
    }
    return (platform, infos, values, pkg, stat)


def frame(spark, name: str, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.fixture
def rules(spark):
    # The six event rules of the feed: encoding keys and rating scores.
    return frame(spark, "event_rules", [
        ("content_exposure", "content_id", "1", None),
        ("content_click", "content_id", "1", 1.0),
        ("page_stay_time", "page_name", "duration", 0.5),
        ("video_play", "content_id", "rate", 2.0),
        ("content_favorite", "content_id", "1", 3.0),
        ("content_share", "content_id", "share_to", 4.0),
    ])


@pytest.fixture
def arms(spark):
    return frame(spark, "report_arms", [
        ("v_ctr2", 1), ("v_lr_v1", 2), ("welfare_v1", 3), ("cartoon_v1", 4), ("animation_v1", 5),
    ])
