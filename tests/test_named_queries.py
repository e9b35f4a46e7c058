"""Run every named query on generated, handcrafted and empty tables, comparing with reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadlens.queries.catalog import get_named_queries
from tests.support import assert_same_rows, run_sql

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def outcomes(request, spark, sample, odd, empty):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    folders = {"sample": sample.folder, "odd": odd.folder, "empty": empty.folder}

    def run_query(name, tables):
        result = QUERIES[name].run(spark.newSession(), folders[tables])
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_result_without_cross_join(
    request, outcomes, name, tables
):
    actual, plan = outcomes[name, tables].result()

    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    assert actual.num_rows > 0 or tables == "empty"
    if QUERIES[name].sql:
        expected = run_sql(request.getfixturevalue(tables).folder, QUERIES[name].sql)
        assert (actual.schema.names, actual.schema.types) == (
            expected.schema.names,
            expected.schema.types,
        )
        assert_same_rows(actual, expected)
