"""Validate every plan against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gateclock.plans.catalog import all_plans
from tests.awkward import generate_edge_case_tables
from tests.builders import SCHEMAS, append_parquet_file
from tests.compare import LARGE_DATA_CONF, assert_matches_sql, physical_plan

PLANS = all_plans()


def check(spark, plan, data_dir):
    result = plan.run(spark, data_dir)
    plan_text = physical_plan(result)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan_text
    if plan.sql:
        assert_matches_sql(result, plan.sql, data_dir)
    else:
        result.toArrow()
    result.unpersist()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark, sample_dir, tmp_path_factory):
    """Return a completed future per selected plan. Checks run concurrently because small plans mostly wait on Spark."""
    session, data_dir = spark.newSession(), sample_dir
    if request.param != "sample":
        data_dir = tmp_path_factory.mktemp(request.param)
        tables = (
            generate_edge_case_tables()
            if request.param == "awkward"
            else {table: [] for table in SCHEMAS}
        )
        for table, rows in tables.items():
            for file_index in range(3):
                append_parquet_file(data_dir, table, rows[file_index::3])
    if request.param == "awkward":
        for key, value in LARGE_DATA_CONF.items():
            session.conf.set(key, value)

    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_plan
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, session, PLANS[name], str(data_dir))
            for name in PLANS
            if name in selected
        }


@pytest.mark.parametrize("name", PLANS)
def test_plan(checks, name):
    checks[name].result()
