"""Tests that compare each job expressible in SQL with the DuckDB reference query of the same name."""

import pytest

from sluiceway.catalog import JOBS
from sluiceway.plans.access import sql as access_sql
from sluiceway.plans.cars import sql as cars_sql
from sluiceway.plans.landing import sql as landing_sql
from sluiceway.plans.quality import sql as quality_sql
from sluiceway.plans.sales import sql as sales_sql
from sluiceway.plans.users import sql as users_sql
from sluiceway.plans.workflows import sql as workflows_sql
from sluiceway.streaming import sql as streaming_sql
from tests.support import assert_matches_sql, get_physical_plan, sample_dir

STATEMENTS = {
    name.lower(): query
    for module in (
        access_sql,
        cars_sql,
        landing_sql,
        quality_sql,
        sales_sql,
        streaming_sql,
        users_sql,
        workflows_sql,
    )
    for name, query in vars(module).items()
    if name.lower() in JOBS
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_sample_data(spark, name):
    data_dir = sample_dir("sf0.001")
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, STATEMENTS[name])


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql_on_edge_case_data_with_large_scale_plan(
    spark, odd, as_if_huge, name
):
    result_df = JOBS[name](spark, odd)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
    assert assert_matches_sql(result_df, odd, STATEMENTS[name]) > 0


@pytest.mark.parametrize(
    "wrong", ["logins + 1", "logins::INT", "if(user_id = 3, NULL, logins)"]
)
def test_assert_matches_sql_detects_mismatches(spark, odd, wrong):
    query = f"SELECT * REPLACE ({wrong} AS logins) FROM ({access_sql.LOGIN_COUNTS})"
    with pytest.raises(AssertionError):
        assert_matches_sql(JOBS["login_counts"](spark, odd), odd, query)
