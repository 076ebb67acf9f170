"""Tests for loading car listings into files, tables and databases, and for price estimation."""

import math
from statistics import median

import pytest
from sluiceway.plans.cars import sql
from sluiceway.plans.cars.branching import (
    cars_branch_delivery,
    route_rows,
    choose_branch,
)
from sluiceway.plans.sql import CLEAN_CARS
from sluiceway.sources.warehouse import CAR_COLUMNS
from tests.support import (
    assert_matches_sql,
    make_car,
    query_duckdb_rows,
    collect_sorted_rows,
    table,
    write_csv_file,
)

LISTINGS = [
    make_car(
        registration="007", car_model_year="2001.0", mileage="-2.9", price=" 10.005"
    ),
    make_car(registration="far", mileage="2147483648"),
    make_car(registration="wordy", price="on request"),
    make_car(registration="dirty", color="N/A"),
    make_car(registration="lower", condition="used", price="1e9"),
    make_car(registration="new", condition="New"),
]


@pytest.fixture
def source(tmp_path):
    return write_csv_file(tmp_path / "cars.csv", CAR_COLUMNS.names, LISTINGS)


def test_choose_branch_is_unbiased_and_deterministic_per_seed():
    branch_choices = [
        [choose_branch(batch_no, seed) for batch_no in range(1000)]
        for seed in (1, 1, 2)
    ]
    assert branch_choices[0] == branch_choices[1] != branch_choices[2]
    assert abs(branch_choices[0].count("csv") - 500) < 80


def test_load_summary_counts_rows_accepted_by_each_branch(spark, odd):
    numeric_predicate = " AND ".join(
        f"{sql.truncate_number(name)} IS NOT NULL"
        for name in ("car_model_year", "mileage", "price")
    )
    counts_sql = f"""
        SELECT batch_no, condition, count(*), count(*) FILTER ({sql.FITS})
        FROM {CLEAN_CARS} WHERE {numeric_predicate} AND {sql.TARGET} IS NOT NULL GROUP BY ALL"""
    load_summary = collect_sorted_rows(cars_branch_delivery(spark, odd))
    assert {branch for _, _, branch, _, _ in load_summary} == {"csv", "table"}
    assert load_summary == [
        (
            batch_no,
            condition,
            choose_branch(batch_no),
            staged_count,
            staged_count if choose_branch(batch_no) == "csv" else valid_count,
        )
        for batch_no, condition, staged_count, valid_count in query_duckdb_rows(
            odd, counts_sql
        )
    ]


def test_routes_all_known_conditions_with_one_destination_per_registration(
    spark, sample
):
    routed_df = route_rows(spark, sample)
    expected_sql = f"SELECT row_id, registration, {sql.TARGET}[:-5] AS route FROM car_details WHERE route IS NOT NULL"
    assert_matches_sql(routed_df.drop("destination"), sample, expected_sql)
    assignments = collect_sorted_rows(
        routed_df.select("registration", "destination").distinct()
    )
    assert len(assignments) == len(dict(assignments))
    assert abs(
        sum(destination == "csv" for _, destination in assignments)
        - len(assignments) / 2
    ) <= 2.5 * math.sqrt(len(assignments))
