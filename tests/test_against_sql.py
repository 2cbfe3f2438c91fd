"""Check that every job expressible in plain SQL returns exactly the same result as its reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgerlake.analytics import queries as analytics
from ledgerlake.plans import queries as plans
from ledgerlake.quality import queries as quality
from ledgerlake.session import temporary_settings
from ledgerlake.sqltext import load_statement
from ledgerlake.streaming import queries as streaming
from tests.support import LARGE_SCALE_SETTINGS, NON_UTC_SETTINGS, assert_matches_sql

JOBS = [
    getattr(module, path.stem)
    for module in (plans, streaming, quality, analytics)
    for path in sorted(Path(module.__file__).with_name("sql").glob("*.sql"))
    if hasattr(module, path.stem)
]
SETTINGS_BY_TABLES = {
    "sample": {},
    "odd": {**LARGE_SCALE_SETTINGS, **NON_UTC_SETTINGS},
    "empty": {},
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently in separate sessions, since a serial run leaves most cores idle."""

    def compare(job, data_dir, settings):
        session = spark.newSession()
        with temporary_settings(session, settings):
            assert_matches_sql(
                job(session, data_dir), load_statement(job.__name__), data_dir
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (job, tables): pool.submit(
            compare, job, request.getfixturevalue(tables), SETTINGS_BY_TABLES[tables]
        )
        for job, tables in ((case["job"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", SETTINGS_BY_TABLES)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
