"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    MANY_PARTITIONS_CONF,
    assert_same_rows,
    dataset_path,
    physical_plan,
    run_sql,
)

AREAS = ("corpus", "models", "calls", "evaluation", "monitoring", "speech")
# Physical operators that indicate an all-pairs join or a row-at-a-time Python UDF.
UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def queries_with_sql():
    for area in AREAS:
        query_module = import_module(f"callsift.queries.{area}")
        sql_module = import_module(f"callsift.queries.{area}_sql")
        for name, query in vars(query_module).items():
            if (
                callable(query)
                and not name.startswith("_")
                and hasattr(sql_module, name.upper())
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


def assert_scalable_plan(df):
    plan = physical_plan(df)
    assert [operator for operator in UNWANTED_OPERATORS if operator in plan] == []


def compare(spark, data_dir, query, sql):
    result = query(spark, data_dir)
    assert_same_rows(result.toArrow(), run_sql(sql, data_dir))
    assert_scalable_plan(result)


@pytest.fixture(scope="module")
def checked_writes():
    """Check the physical plan of every write, since a job's result only scans the written output."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert_scalable_plan(writer._df)
            write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, checked_writes):
    """Run this module's selected comparisons concurrently, since each mostly waits on small jobs.

    The edge case ("awkward") tables are also split into many slices and read in a different
    session time zone.
    """
    edge_case_session = spark.newSession()
    for key, value in {
        **MANY_PARTITIONS_CONF,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }.items():
        edge_case_session.conf.set(key, value)
    inputs = {
        "standard": (spark, dataset_path("sf0.01")),
        "awkward": (edge_case_session, awkward_dir),
    }
    pool = ThreadPoolExecutor(4)

    def submit_comparison(tables, query, sql):
        return pool.submit(compare, *inputs[tables], query, sql)

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    yield {
        item.name: submit_comparison(**item.callspec.params) for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["standard", "awkward"])
@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(request, comparisons, tables, query, sql):
    comparisons[request.node.name].result()
