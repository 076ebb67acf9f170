"""DuckDB reference queries for the users table jobs."""

_CHECKED = """
    given AS (
        SELECT row_id, statement_id,
            if('id' IN supplied, id, NULL) AS id, if('name' IN supplied, name, NULL) AS name,
            if('age' IN supplied, age, NULL) AS age, if('city' IN supplied, city, NULL) AS city,
            if('is_active' IN supplied, is_active, true) AS is_active
        FROM user_inserts),
    violations(row_id, column_name, statement_id, rule, first_row_id) AS (
        SELECT row_id, 'id', statement_id, 'duplicate_key', min(row_id) OVER (PARTITION BY id) AS first_row_id
        FROM given WHERE id IS NOT NULL QUALIFY first_row_id < row_id
        UNION ALL SELECT row_id, 'name', statement_id, 'not_null', NULL FROM given WHERE name IS NULL
        UNION ALL SELECT row_id, 'age', statement_id, 'not_null', NULL FROM given WHERE age IS NULL
        UNION ALL SELECT row_id, 'name', statement_id, 'too_long', NULL FROM given WHERE length(name) > 50
        UNION ALL SELECT row_id, 'city', statement_id, 'too_long', NULL FROM given WHERE length(city) > 50)
"""

USERS_CONSTRAINT_VIOLATIONS = f"WITH {_CHECKED} SELECT * FROM violations"

USERS_TABLE_LIFECYCLE = f"""
    WITH {_CHECKED}
    SELECT coalesce(id, coalesce(max(id) OVER (), 0) + count(*) FILTER (id IS NULL) OVER (ORDER BY row_id)) AS id,
        name, age, city, is_active, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS created_at
    FROM given ANTI JOIN violations USING (statement_id)
"""
