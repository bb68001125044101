"""Every job whose result SQL can state is compared with that statement, on sample and on awkward tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyhouse.cli import JOBS
from tallyhouse.operators import running
from tallyhouse.plans import reports, tables_sql
from tests.awkward import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_matches_sql,
    get_data_folder,
    settings,
    write_tables,
)

STATEMENTS = {"run_sql": tables_sql.YEARLY_CATEGORY_SALES} | {
    name: statement
    for name, job in JOBS.items()
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

NON_DEFAULT_SESSION_CONF = CLUSTER_LIKE_CONF | {
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


def compare_jobs(spark, folder: str, names: list[str]) -> dict[str, Future]:
    """Compare several jobs at a time, since each leaves most cores idle on inputs this small."""

    def compare(name: str) -> None:
        job = JOBS[name]
        assert_matches_sql(
            job(spark, folder),
            folder,
            STATEMENTS[name],
            job.__module__ == reports.__name__,
        )

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(compare, name) for name in names}


def get_selected_jobs(request) -> Iterator[str]:
    """The jobs for which this run asks the requesting fixture."""
    for test in request.session.items:
        if request.fixturename in test.fixturenames:
            yield test.callspec.params["name"]


@pytest.fixture(scope="module")
def on_sample_tables(spark, request):
    return compare_jobs(
        spark, get_data_folder("sf0.001"), list(get_selected_jobs(request))
    )


@pytest.fixture(scope="module")
def on_awkward_tables(spark, request, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
    with settings(
        spark, NON_DEFAULT_SESSION_CONF
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(running, "ROWS_PER_TASK", 20)
        return compare_jobs(spark, folder, list(get_selected_jobs(request)))


@pytest.mark.parametrize("name", STATEMENTS)
def test_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_awkward_tables_in_an_unusual_session(on_awkward_tables, name):
    on_awkward_tables[name].result()
