from __future__ import annotations

import pytest

from ledgerlake.session import build_session, temporary_settings
from tests import odd_tables
from tests.support import LARGE_SCALE_SETTINGS, NON_UTC_SETTINGS, sample_dir


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def at_scale(spark):
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def far_from_utc(spark):
    with temporary_settings(spark, NON_UTC_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"))
