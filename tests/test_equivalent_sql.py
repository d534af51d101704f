"""Verify that each job with a ``.sql`` file exactly matches the result of running that query in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from paywheel import jobs
from paywheel.equivalent_sql import load_equivalent_sql
from paywheel.session import override_settings
from tests.messy_tables import generate_messy_tables
from tests.support import assert_equals_sql, physical_plan, write_tables

STATEMENTS = load_equivalent_sql()


@pytest.fixture(scope="module", params=["sample", "messy", "messy-shuffled", "empty"])
def data_dir(request, spark, medium_dir, tmp_path_factory):
    """Yield the input directory. ``messy-shuffled`` disables automatic broadcast joins to simulate very large tables."""
    if request.param == "sample":
        yield medium_dir
    elif request.param == "messy-shuffled":
        with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield write_tables(
                tmp_path_factory.mktemp(request.param), generate_messy_tables(seed=7)
            )
    else:
        tables = generate_messy_tables(seed=1) if request.param == "messy" else {}
        yield write_tables(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, since a single job on small tables would leave most cores idle."""

    def run_job(name):
        result_df = getattr(jobs, name)(spark, data_dir)
        return result_df.toArrow(), physical_plan(result_df)

    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_job, name)
            for name in STATEMENTS
            if name in selected_jobs
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_equivalent_sql(results, data_dir, name):
    actual, plan = results[name].result()
    assert_equals_sql(actual, data_dir, STATEMENTS[name])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
