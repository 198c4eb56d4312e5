"""Fixtures shared by all tests."""

import pytest

from tests.hostile import generate_fuzz_tables
from tests.support import large_input_plans, write_tables
from trialweave.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST. Results must not depend on the time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_at_scale(spark):
    with large_input_plans(spark):
        yield


@pytest.fixture(scope="session")
def hostile(tmp_path_factory):
    """Write a full set of fuzz tables with many edge-case rows and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_fuzz_tables(seed=1)
    )
