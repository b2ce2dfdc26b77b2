"""Compare every job that has a reference SQL query with that query's result in DuckDB."""

import importlib
import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException

from purser.catalog import Job, get_all_jobs
from purser.plans.ingest import load_manifest_files
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_documented_columns,
    assert_matches_sql,
    configured,
    get_physical_plan,
)

NON_UTC_CONF = {"spark.sql.session.timeZone": "Pacific/Auckland"}

# Maps each scenario to its input tables fixture and Spark session config.
SCENARIOS = {
    "supplied": ("supplied_tables", {}),
    "odd": ("odd_tables", NON_UTC_CONF),
    "odd_as_if_large": ("odd_tables", NON_UTC_CONF | LARGE_DATA_SETTINGS),
    "empty": ("empty_tables", {}),
}


def get_expected_sql(job: Job) -> str | None:
    """Return the job's `<JOB_NAME>_SQL` constant from its sibling `_sql` module, if defined."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


def compare(spark, job, data_dir):
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df, get_expected_sql(job), data_dir)
    assert_documented_columns(job.__name__, result_df)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Run a scenario's selected comparisons concurrently, as one alone leaves most cores idle."""
    fixture_name, conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    jobs = [
        params["job"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    with configured(spark, conf), ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(compare, spark, job, data_dir) for job in jobs}


@pytest.mark.parametrize(
    "job", [job for job in get_all_jobs().values() if get_expected_sql(job)]
)
def test_result_matches_reference_sql(request, comparisons, job):
    if (
        job is load_manifest_files
        and request.node.callspec.params["comparisons"] == "empty"
    ):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            comparisons[job].result()
    else:
        comparisons[job].result()
