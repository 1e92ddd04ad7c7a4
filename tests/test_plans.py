"""Tests comparing each plan with its reference SQL on recorded, edge-case and empty datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugeworks.plans.index import discover_plans, get_expected_sql
from tests.comparing import assert_same_table, run_sql
from tests.odd_datasets import write_datasets

PLANS = discover_plans()


@pytest.fixture(scope="module")
def folder_of(tmp_path_factory):
    synthetic_dirs = {
        "odd": write_datasets(tmp_path_factory.mktemp("odd")),
        "empty": write_datasets(tmp_path_factory.mktemp("empty"), empty=True),
    }
    return (
        lambda data: synthetic_dirs.get(data)
        or f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    )


@pytest.fixture(scope="module")
def results(spark, folder_of, request):
    """Start the selected cases concurrently up front, since plans mostly wait on small inputs."""

    def run_plan(name, data):
        return PLANS[name](spark, folder_of(data)).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_plan, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("data", ["odd", "empty", "recorded"])
def test_plan_runs_and_matches_reference_sql(results, folder_of, name, data):
    actual = results[name, data].result()
    sql = get_expected_sql(PLANS[name])
    if sql:
        assert_same_table(actual, run_sql(sql, folder_of(data)))
    elif data == "empty":
        assert actual.num_rows == 0
