"""DuckDB reference queries for the customer and purchase jobs."""

from sluiceway.plans.sql import CLEAN_CUSTOMERS, CLEAN_PURCHASES

PAIRS = f"{CLEAN_CUSTOMERS} c JOIN {CLEAN_PURCHASES} p ON p.customer_id = c.id"
JOINED = "name, email, country, product_name, price, quantity, round(price * quantity, 10) AS total_price"

# Batches that trigger a refresh: both sources have changed since the previous refresh.
REFRESHES = """
    RECURSIVE refreshes(version, upto) AS (
        SELECT 0, -(2::BIGINT << 40)
        UNION ALL
        SELECT version + 1, greatest(min(c.batch_no), min(p.batch_no))
        FROM refreshes
        JOIN (SELECT DISTINCT batch_no FROM customer_info) c ON c.batch_no > upto
        JOIN (SELECT DISTINCT batch_no FROM product_purchases) p ON p.batch_no > upto
        GROUP BY version)
"""

_CURRENT = "QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, row_id DESC) = 1"

CUSTOMER_PURCHASES_JOIN = f"SELECT {JOINED} FROM {PAIRS}"

INNER_JOIN_ALL_COLUMNS = """
    SELECT c.id AS id_x, name, email, ip_address, city, country,
        p.id AS id_y, customer_id, product_name, price, quantity
    FROM customer_info c JOIN product_purchases p ON p.customer_id = c.id
"""

UNMATCHED_PURCHASES = f"""
    SELECT row_id, customer_id,
        CASE WHEN row_id NOT IN (SELECT row_id FROM {CLEAN_PURCHASES}) THEN 'incomplete_purchase'
             WHEN customer_id NOT IN (SELECT id FROM customer_info WHERE id IS NOT NULL) THEN 'unknown_customer'
             ELSE 'incomplete_customer' END AS reason
    FROM product_purchases WHERE row_id NOT IN (SELECT p.row_id FROM {PAIRS})
"""

VERSIONED_PURCHASES_PUBLISH = f"""
    WITH versions AS (SELECT batch_no, row_number() OVER (ORDER BY batch_no)::INT AS version
                      FROM product_purchases GROUP BY batch_no)
    SELECT version, unnest(['local', 'mirror']) AS destination, v.batch_no, count(row_id) AS row_count,
        count(DISTINCT product_name) AS products, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
    FROM versions v LEFT JOIN {CLEAN_PURCHASES} p ON p.batch_no <= v.batch_no GROUP BY version, v.batch_no
"""

VERSIONED_CUSTOMER_PURCHASES = f"""
    WITH {REFRESHES}
    SELECT version, {JOINED} FROM {PAIRS} JOIN refreshes ON greatest(c.batch_no, p.batch_no) <= upto
"""

CUSTOMERS_BY_COUNTRY = f"""
    SELECT country, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, country) AS position
    FROM {CLEAN_CUSTOMERS} GROUP BY country
"""

PURCHASE_COUNTS_BY_CUSTOMER = """
    SELECT customer_id, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, customer_id) AS position
    FROM product_purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

COUNTRY_COUNTS_BY_DELIVERY = f"""
    SELECT d.batch_no, country, count(*) AS count, count(*) FILTER (c.batch_no = d.batch_no) AS added
    FROM (SELECT DISTINCT batch_no FROM customer_info) d JOIN {CLEAN_CUSTOMERS} c ON c.batch_no <= d.batch_no
    GROUP BY ALL
"""

COUNTRY_REVENUE = f"""
    SELECT country, count(DISTINCT c.id) AS customers, count(DISTINCT customer_id) AS buyers,
        count(p.row_id) AS purchases, coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(price * quantity), 0) AS revenue
    FROM {CLEAN_CUSTOMERS} c LEFT JOIN {CLEAN_PURCHASES} p ON p.customer_id = c.id GROUP BY country
"""

TOP_PRODUCTS_BY_COUNTRY = f"""
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY sum(quantity) DESC, product_name)::INT AS position,
        product_name, sum(quantity)::BIGINT AS units, count(*) AS purchases
    FROM {PAIRS} GROUP BY country, product_name QUALIFY position <= 5
"""

CUSTOMERS_UPSERT = f"""
    SELECT id, name, email, ip_address, city, country,
        min(batch_no) OVER (PARTITION BY id) AS first_batch_no, batch_no AS last_batch_no
    FROM {CLEAN_CUSTOMERS} {_CURRENT}
"""

CUSTOMER_CHANGE_HISTORY = f"""
    WITH kept AS (SELECT *, [name, email, ip_address, city, country] AS state FROM {CLEAN_CUSTOMERS}
                  QUALIFY row_id = max(row_id) OVER (PARTITION BY id, batch_no)),
    changes AS (FROM kept QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY batch_no))
    SELECT id, name, email, ip_address, city, country, batch_no AS valid_from,
        lead(batch_no) OVER (PARTITION BY id ORDER BY batch_no) AS valid_to
    FROM changes
"""

ASSIGN_KEYS = f"""
    SELECT row_id, batch_no, id, row_number() OVER (ORDER BY batch_no, row_id) AS purchase_key FROM {CLEAN_PURCHASES}
"""

INCREMENTAL_CUSTOMER_PURCHASES = f"""
    SELECT p.row_id, {JOINED}
    FROM (FROM {CLEAN_CUSTOMERS} {_CURRENT}) c JOIN {CLEAN_PURCHASES} p ON p.customer_id = c.id
"""
