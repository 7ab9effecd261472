"""Check every query's physical plan and reference SQL parity on sample, edge-case, blank and empty datasets."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrameWriter

from casemart.queries import QUERIES
from casemart.sql_specs import has_sql
from tests.compare import assert_matches_sql, get_executed_plan

DATASET_FIXTURES = ("sample_dir", "awkward_dir", "blank_dir", "empty_dir")

# Matches Cartesian products, nested loop joins, Python/pandas UDFs and windows without a partition key.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|windowspecdefinition\([^,]* (ASC|DESC) "


@pytest.fixture(scope="module")
def checked_steps(spark):
    """Fail any intermediate write or checkpoint whose physical plan contains an unscalable operator."""

    def with_plan_check(action, get_df):
        def wrapper(self, *args, **kwargs):
            assert not re.search(
                UNSCALABLE_PLAN_PATTERN,
                get_df(self)._jdf.queryExecution().sparkPlan().toString(),
            )
            return action(self, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            with_plan_check(dataframe_cls.checkpoint, lambda df: df),
        )
        for name in ("parquet", "csv", "json"):
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_check(
                    getattr(DataFrameWriter, name), lambda writer: writer._df
                ),
            )
        yield


@pytest.fixture(scope="module")
def outcomes(spark, request, checked_steps):
    """Yield futures for the selected queries, run concurrently because each spends most of its time waiting."""

    @inheritable_thread_target(spark)
    def run_query(name: str, data_dir: str):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.toArrow(), get_executed_plan(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tracker"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tracker"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tracker", DATASET_FIXTURES)
def test_query(outcomes, request, name, tracker):
    table, plan = outcomes[name, tracker].result()
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
    if tracker in ("sample_dir", "awkward_dir"):
        assert table.num_rows > 0
    if has_sql(name):
        assert_matches_sql(table, name, request.getfixturevalue(tracker))
