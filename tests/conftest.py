"""Shared fixtures: one local session with a fresh checkpoint folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """A folder of source tables; TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[8]").appName("revlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", scratch + "/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints/rdd")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A new folder for one test's outputs and checkpoints."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
