"""DuckDB reference queries for the expected output of the data quality reports."""

from sluiceway.plans.sql import (
    CLEAN_PURCHASES,
    unpivot_cells,
    missing,
    infer_type_label,
)
from sluiceway.sources.warehouse import CAR_COLUMNS, CUSTOMER_COLUMNS, PURCHASE_COLUMNS

_SOURCES = {
    "customer_info": CUSTOMER_COLUMNS.names,
    "product_purchases": PURCHASE_COLUMNS.names,
    "car_details": CAR_COLUMNS.names,
}

_FLAGS = [
    f"coalesce({name}::VARCHAR, '') = '' AS {name}_is_null"
    for name in CUSTOMER_COLUMNS.names
]

FLAG_NULL_CELLS = f"SELECT row_id, {', '.join(_FLAGS)} FROM customer_info"

TABLE_COLUMN_PROFILE = f"""
    WITH texts AS (SELECT * REPLACE (coalesce(cell, '') AS cell) FROM ({unpivot_cells("car_details", CAR_COLUMNS.names)}))
    SELECT list_position({CAR_COLUMNS.names}, column_name)::INT AS position, column_name,
        arg_min({infer_type_label("cell")}, row_id) AS data_type, count(*) FILTER (cell = '') AS empty_cells,
        count(DISTINCT nullif(cell, '')) AS unique_count,
        coalesce(array_to_string(list_sort(list(DISTINCT cell) FILTER (cell != ''))[:100], ', '), '') AS unique_values,
        unique_count > 100 AS truncated
    FROM unnest({CAR_COLUMNS.names}) c(column_name) LEFT JOIN texts USING (column_name) GROUP BY column_name
"""

COLUMN_DISTINCT_VALUES = f"""
    SELECT column_name, cell, count(*) AS occurrences FROM ({unpivot_cells("customer_info", CUSTOMER_COLUMNS.names)})
    WHERE cell != '' GROUP BY ALL
"""

PREVIEW_ROWS = f"""
    SELECT stage, row_number() OVER (PARTITION BY stage ORDER BY row_id) AS position, * EXCLUDE (stage, batch_no)
    FROM (SELECT 'read' AS stage, * FROM product_purchases UNION ALL SELECT 'clean', * FROM {CLEAN_PURCHASES})
    QUALIFY position <= 5 OR position > count(*) OVER (PARTITION BY stage) - 5
"""

MISSING_CELL_PATTERNS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source,
            concat_ws(',', {", ".join(f"if({missing(name)}, '{name}', NULL)" for name in columns)}) AS missing_columns,
            count(*) AS row_count, count(*) / (SELECT count(*) FROM {source}) AS share
        FROM {source} GROUP BY missing_columns"""
    for source, columns in _SOURCES.items()
)

DUPLICATE_KEY_REPORT = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, {columns[0]}::VARCHAR AS key_value, count(*) AS row_count,
            count(DISTINCT row({", ".join(columns)})) AS variants, min(row_id) AS first_row_id
        FROM {source} WHERE NOT {missing(columns[0])} GROUP BY key_value HAVING count(*) > 1"""
    for source, columns in _SOURCES.items()
)

_CATEGORIES = unpivot_cells(
    "car_details",
    ["car_make", "color", "transmission", "fuel_type", "condition", "location"],
)

DELIVERY_PROFILE_DRIFT = f"""
    WITH shares AS (
        SELECT batch_no, column_name, if({missing("cell")}, '', cell) AS category,
            count(*) / sum(count(*)) OVER (PARTITION BY batch_no, column_name) AS share,
            min(batch_no) OVER (PARTITION BY column_name, category) AS debut
        FROM ({_CATEGORIES}) GROUP BY batch_no, column_name, category),
    timeline AS (SELECT batch_no, lag(batch_no) OVER (ORDER BY batch_no) AS earlier FROM car_details GROUP BY batch_no)
    SELECT s.batch_no, s.column_name, sum(if(s.category = '', s.share, 0)) AS missing_share,
        count(*) FILTER (s.category != '' AND s.debut = s.batch_no) AS new_values,
        if(earlier IS NULL, NULL, 1 - sum(least(s.share, coalesce(e.share, 0)))) AS distance
    FROM shares s JOIN timeline USING (batch_no)
    LEFT JOIN shares e ON (e.batch_no, e.column_name, e.category) = (earlier, s.column_name, s.category)
    GROUP BY s.batch_no, s.column_name, earlier
"""
