"""DuckDB reference queries for the car jobs."""

from sluiceway.plans.sql import CLEAN_CARS, is_complete, is_number, parse_number
from sluiceway.sources.warehouse import CAR_COLUMNS


def _violated_rule(name: str) -> str:
    if name in ("car_model_year", "mileage", "price"):
        value = parse_number(name)
        in_range = (
            f"abs(round({value}, 2)) < 100000000"
            if name == "price"
            else f"TRY_CAST(trunc({value}) AS INT) NOTNULL"
        )
        return f"if({name} IS NULL OR {in_range}, NULL, if({is_number(name)}, 'overflow', 'not_a_number'))"
    max_length = {"registration": 10, "transmission": 20, "fuel_type": 20}.get(name, 50)
    return f"CASE WHEN length({name}) > {max_length} THEN 'too_long' END"


def truncate_number(name: str) -> str:
    """Build SQL that truncates a number toward zero, yielding null unless its magnitude is below 1e18."""
    return f"(CASE WHEN abs({parse_number(name)}) < 1000000000000000000 THEN trunc({parse_number(name)})::BIGINT END)"


FITS = f"(coalesce({', '.join(map(_violated_rule, CAR_COLUMNS.names))}) IS NULL)"

TARGET = """(CASE condition WHEN 'New' THEN 'new_car' WHEN 'Used' THEN 'used_car'
                            WHEN 'Certified Pre-Owned' THEN 'certified_car' END)"""

TYPED_COLUMNS = f"""
    registration, car_make, car_model, TRY_CAST(trunc({parse_number("car_model_year")}) AS INT) AS car_model_year, color,
    TRY_CAST(trunc({parse_number("mileage")}) AS INT) AS mileage,
    TRY_CAST(round({parse_number("price")}, 2) AS DECIMAL(10, 2)) AS price, transmission, fuel_type, condition, location
"""

LOADED_CARS = f"SELECT {TARGET} AS target, {TYPED_COLUMNS} FROM {CLEAN_CARS} WHERE {FITS} AND {TARGET} IS NOT NULL"

CARS_TO_DATABASE = f"""
    SELECT target, count(registration) AS row_count, count(DISTINCT registration) AS registrations,
        coalesce(sum(mileage), 0)::BIGINT AS total_mileage, coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_price
    FROM unnest(['new_car', 'used_car', 'certified_car']) t(target) LEFT JOIN ({LOADED_CARS}) USING (target)
    GROUP BY target
"""

CARS_CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT row_id, '{name}' AS column_name, {_violated_rule(name)} AS rule, {name} AS cell
        FROM {CLEAN_CARS} WHERE rule IS NOT NULL"""
    for name in CAR_COLUMNS.names
)

CARS_LOAD_RECONCILIATION = f"""
    SELECT batch_no,
        CASE WHEN NOT {is_complete(CAR_COLUMNS.names)} THEN 'incomplete' WHEN {TARGET} IS NULL THEN 'other_condition'
             WHEN NOT {FITS} THEN 'refused' ELSE {TARGET} END AS outcome,
        count(*) AS row_count
    FROM car_details GROUP BY ALL
"""

TRANSFORM_CHAIN = f"""
    SELECT row_id, registration, car_make, car_model, {truncate_number("car_model_year")} AS car_model_year,
        {truncate_number("mileage")} AS mileage, condition
    FROM {CLEAN_CARS} WHERE fuel_type = 'Battery'
"""
