"""Check that every job with an exact result matches its DuckDB reference query."""

import inspect
from functools import partial
from importlib import import_module

import pytest

from starhouse.session import run_concurrently
from tests.support import assert_matches_sql, get_physical_plan

PACKAGES = ("cleaning", "plans", "quality", "reports", "profiling", "identity")
UNSCALABLE_NODES = ("CartesianProduct", "Broadcast", "EvalPython", "InPandas")


def find_jobs_with_sql():
    """Yield a test case for each job whose uppercased name is in its package's ``duckdb_sql``."""
    for package in PACKAGES:
        jobs_module = import_module(f"starhouse.{package}.queries")
        reference_queries = vars(import_module(f"starhouse.{package}.duckdb_sql"))
        for name, job in inspect.getmembers(jobs_module, inspect.isfunction):
            if name.upper() in reference_queries:
                yield pytest.param(job, reference_queries[name.upper()], id=name)


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, shuffling, data_folder, job, sql):
    def check_job(session, data_dir, forbidden_nodes=()):
        result_df = job(session, data_dir)
        plan = get_physical_plan(result_df)
        assert [node for node in forbidden_nodes if node in plan] == []
        assert_matches_sql(result_df, sql, data_dir)

    checks = {
        n: partial(check_job, spark, data_folder(n))
        for n in ("sf0.001", "awkward", "empty")
    }
    checks["unloadable"] = partial(
        check_job, shuffling, data_folder("unloadable"), UNSCALABLE_NODES
    )
    run_concurrently(spark, checks)
