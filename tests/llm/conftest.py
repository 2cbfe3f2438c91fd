from __future__ import annotations

import pytest

from ledgerlake.llm.frames import BROADCAST_BYTES_SETTING
from ledgerlake.session import temporary_settings
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return corpus.write_tables(
        tmp_path_factory.mktemp("odd_corpus"), **corpus.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return corpus.write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def without_broadcasts(spark, at_scale):
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "-1"}):
        yield


@pytest.fixture(
    params=[["sample"], ["odd_corpus", "without_broadcasts"], ["empty_corpus"]],
    ids=lambda names: names[0],
)
def folder(request):
    """Return the sample, edge-case or empty data directory. Edge cases also exercise the non-broadcast code paths."""
    data_dir, *_ = map(request.getfixturevalue, request.param)
    return data_dir
