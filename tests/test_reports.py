"""Validate each report against its reference SQL or brute-force implementation."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest
from pyspark import inheritable_thread_target

from quintrel.plans import load_sql
from quintrel.plans.reports import REPORTS
from tests.expected import assistant, domains, markets, network
from tests.support import assert_matches_sql, sample_folder

EQUIVALENT_REPORTS = {
    "chat_sessions": "stream_sessions",
    "conversation_states": "stream_slot_state",
    "booking_submissions": "book_reservations",
}
CHECKS = {
    name.removeprefix("check_"): function
    for module in (assistant, domains, markets, network)
    for name, function in vars(module).items()
    if name.startswith("check_")
}


def get_reference_sql(name):
    package = REPORTS[name].__module__.split(".")[-2]
    query_name = EQUIVALENT_REPORTS.get(name, name)
    exists = (
        resources.files(f"quintrel.plans.{package}") / "sql" / f"{query_name}.sql"
    ).is_file()
    return load_sql(package, query_name) if exists else None


def run(spark, name, folder):
    return REPORTS[name](spark, folder).toArrow()


def check_report(result, name, folder):
    if query := get_reference_sql(name):
        assert_matches_sql(result, query, folder)
    else:
        CHECKS[name](result, folder)


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Yield a future per selected test in the class. Small reports are latency-bound, so they run concurrently."""
    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(inheritable_thread_target(spark)(run), spark, name, folder)
        for name in report_names
    }
    pool.shutdown(cancel_futures=True)


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder():
        return sample_folder("sf0.001")

    @pytest.mark.parametrize(
        "name", [name for name in REPORTS if get_reference_sql(name)]
    )
    def test_report(self, results, folder, name):
        check_report(results[name].result(), name, folder)
