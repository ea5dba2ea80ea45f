"""Test built-in queries against their reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_matches_sql
from tripstrata.plans.catalog import all_queries
from tripstrata.plans.expected import expected_sql, queries_with_sql

QUERIES = all_queries()
WITH_SQL = queries_with_sql()
WITHOUT_SQL = sorted(set(QUERIES) - set(WITH_SQL))
# Strict loads reject an empty directory, and header-based reads need a file to infer columns.
MISSING_FILE_ERRORS = {
    "strict_bronze_load": FileNotFoundError,
    "full_refresh": FileNotFoundError,
    "full_refresh_restart": FileNotFoundError,
    "inbox_with_declared_types": FileNotFoundError,
    "inbox_with_inferred_types": FileNotFoundError,
    "export_records": AnalysisException,
    "records_per_export": AnalysisException,
}
COMPARISONS = [
    *((name, dataset) for name in WITH_SQL for dataset in ("sample_dir", "odd_dir")),
    *((name, "empty_dir") for name in WITH_SQL if name not in MISSING_FILE_ERRORS),
]
SLOW_OPERATORS = (
    "EvalPython",
    "InPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)
# Sigma clipping iterates in Python, but on a few aggregates per key rather than on trip rows.
ALLOWED_PANDAS_OPERATOR = "FlatMapGroupsInPandas [key#"


def assert_no_slow_operator(df) -> None:
    plan = (
        df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .replace(ALLOWED_PANDAS_OPERATOR, "")
    )
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, verifying that queries can share a session.

    Also check the plan of every DataFrame they write for slow operators.
    """
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_no_slow_operator(df)
        original_init(writer, df)

    def compare(name: str, data_dir: str):
        result = QUERIES[name](spark, data_dir)
        assert_matches_sql(result, expected_sql(name), data_dir)
        return result

    selected = [
        (test.callspec.params["name"], test.callspec.params["dataset"])
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield {
            (name, dataset): pool.submit(
                compare, name, request.getfixturevalue(dataset)
            )
            for name, dataset in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, dataset", COMPARISONS)
def test_query_matches_reference_sql(comparisons, name, dataset):
    assert_no_slow_operator(comparisons[name, dataset].result())


@pytest.mark.parametrize("name", sorted(MISSING_FILE_ERRORS))
def test_query_raises_when_required_file_is_missing(spark, empty_dir, name):
    with pytest.raises(MISSING_FILE_ERRORS[name]):
        QUERIES[name](spark, empty_dir)
