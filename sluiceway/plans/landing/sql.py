"""DuckDB reference queries for the expected output of the landing jobs."""

from collections.abc import Sequence

from sluiceway.plans.cars.sql import FITS, TYPED_COLUMNS
from sluiceway.plans.sql import missing, parse_number, infer_type_label, parse_bigint
from sluiceway.sources.warehouse import CAR_COLUMNS, CUSTOMER_COLUMNS, PURCHASE_COLUMNS

# Tokenize each CSV file into fields with their trailing delimiters, then group the tokens into records.
PARSED_FILES = r"""
    files AS (FROM landed_files WHERE file_format = 'csv'),
    tokens AS (
        SELECT file_id, unnest(list) AS token, generate_subscripts(list, 1) AS token_no
        FROM (SELECT file_id, regexp_extract_all(content || chr(10), '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS list
              FROM files)),
    pieces AS (
        SELECT file_id, token_no, regexp_replace(token, '(,|\r?\n)$', '') AS piece,
            count(*) FILTER (ends_with(token, chr(10))) OVER (
                PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
        FROM tokens),
    lines AS (
        SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
            list(if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece) ORDER BY token_no) AS fields
        FROM pieces GROUP BY file_id, line HAVING count(*) > 1 OR max(piece) != ''),
    headers AS (SELECT file_id, dataset, landed_at, fields AS header FROM lines JOIN files USING (file_id)
                WHERE record_no = 0),
    records AS (FROM lines JOIN headers USING (file_id) WHERE record_no > 0),
    named AS (SELECT file_id, dataset, generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name
              FROM headers),
    cells AS (SELECT named.*, record_no, if(record_no IS NULL, NULL, coalesce(fields[position], '')) AS cell
              FROM named LEFT JOIN records USING (file_id))
"""

_TYPED_PURCHASE = f"""
    {parse_bigint("t.id")} AS id, {parse_bigint("t.customer_id")} AS customer_id, product_name,
    {parse_number("t.price", "DOUBLE")} AS price, {parse_bigint("t.quantity")} AS quantity
"""


def _select_by_position(columns: Sequence[str], null_condition: str) -> str:
    fields = {
        name: f"fields[{position}]" for position, name in enumerate(columns, start=1)
    }
    return ", ".join(
        f"if({null_condition.format(field)}, NULL, {field}) AS {name}"
        for name, field in fields.items()
    )


CSV_SCAN_RAW = f"""
    WITH {PARSED_FILES} SELECT file_id, record_no, position, column_name, cell FROM cells WHERE cell IS NOT NULL
"""

CSV_SCAN_TYPED = f"""
    WITH {PARSED_FILES},
    t AS (SELECT file_id, record_no, {_select_by_position(PURCHASE_COLUMNS.names, missing("{}"))}
          FROM records WHERE dataset = 'purchases' AND header = {PURCHASE_COLUMNS.names}),
    typed AS (SELECT file_id, record_no, {_TYPED_PURCHASE},
                  list_count([t.id, t.customer_id, t.price, t.quantity]) AS given FROM t)
    SELECT * EXCLUDE (given), (given - list_count([id, customer_id, price, quantity]))::INT AS bad_cells FROM typed
"""

_BY_NAME = [
    f"nullif(fields[list_position(header, '{n}')], '') AS {n}"
    for n in [*CUSTOMER_COLUMNS.names, "channel"]
]

APPEND_BATCHES = f"""
    WITH {PARSED_FILES} SELECT file_id, record_no, {", ".join(_BY_NAME)} FROM records WHERE dataset = 'customers'
"""

CSV_COLUMN_PROFILE = f"""
    WITH {PARSED_FILES}
    SELECT file_id, position, column_name, arg_min({infer_type_label("cell")}, record_no) AS data_type,
        count(DISTINCT nullif(cell, '')) AS unique_count,
        coalesce(string_agg(DISTINCT cell, ', ' ORDER BY cell) FILTER (cell != ''), '') AS unique_values
    FROM cells GROUP BY ALL
"""

CSV_INFER_COLUMN_TYPES = f"""
    WITH {PARSED_FILES},
    labelled AS (SELECT *, if(cell NOTNULL AND {missing("cell")}, 'missing', {infer_type_label("cell")}) AS label FROM cells)
    SELECT dataset, column_name, arg_max(label, list_position(['int', 'float', 'str'], label)) AS data_type,
        count(*) FILTER (label = 'int') AS int_cells, count(*) FILTER (label = 'float') AS float_cells,
        count(*) FILTER (label = 'str') AS str_cells, count(*) FILTER (label = 'missing') AS missing_cells
    FROM labelled GROUP BY ALL
"""

CSV_FILE_VALIDATION = f"""
    WITH {PARSED_FILES},
    counts AS (SELECT file_id, count(*) AS n, count(*) FILTER (len(fields) < len(header)) AS short,
                   count(*) FILTER (len(fields) > len(header)) AS long FROM records GROUP BY file_id)
    SELECT file_id,
        CASE WHEN content IS NULL THEN 'unreadable' WHEN header IS NULL THEN 'empty' WHEN n IS NULL THEN 'header_only'
             WHEN short + long > 0 THEN 'ragged' ELSE 'ok' END AS status,
        coalesce(len(header), 0)::INT AS header_fields, coalesce(n, 0) AS records,
        coalesce(short, 0) AS short_records, coalesce(long, 0) AS long_records,
        if(content IS NULL, NULL,
           nullif(min(file_id) OVER (PARTITION BY files.dataset, file_name, content), file_id)) AS copy_of
    FROM files LEFT JOIN headers USING (file_id) LEFT JOIN counts USING (file_id)
"""

CSV_HEADER_DRIFT = f"""
    WITH {PARSED_FILES},
    pairs AS (SELECT *, lag(file_id) OVER arrival AS previous_file_id, lag(header) OVER arrival AS previous
              FROM headers WINDOW arrival AS (PARTITION BY dataset ORDER BY landed_at, file_id)),
    compared AS (SELECT *, list_position(previous, column_name)::INT AS old_position,
                     list_position(header, column_name)::INT AS new_position
                 FROM (SELECT *, unnest(list_distinct(header || previous)) AS column_name FROM pairs))
    SELECT file_id, column_name, dataset, previous_file_id,
        if(old_position IS NULL, 'added', if(new_position IS NULL, 'removed', 'moved')) AS change,
        old_position, new_position
    FROM compared WHERE previous_file_id IS NOT NULL AND old_position IS DISTINCT FROM new_position
"""

TABLE_COPY_WHERE = f"""
    WITH {PARSED_FILES},
    cars AS (SELECT file_id, len(fields) AS width, {_select_by_position(CAR_COLUMNS.names, "{} = ''")}
             FROM records WHERE dataset = 'cars')
    SELECT {TYPED_COLUMNS} FROM cars
    WHERE condition = 'Used'
        AND file_id NOT IN (SELECT file_id FROM cars WHERE width != 11 OR (condition = 'Used' AND NOT {FITS}))
"""

_BY_MEMBER = [
    f"max(cell) FILTER (member = '{name}') AS {name}" for name in PURCHASE_COLUMNS.names
]

JSON_COLUMNS_DECODE = f"""
    WITH documents AS (SELECT file_id, if(json_valid(content), content, NULL)::JSON AS document
                       FROM landed_files WHERE file_format = 'json'),
    members AS (SELECT file_id, member, (document -> member)::MAP(VARCHAR, JSON) AS cells
                FROM documents, unnest({PURCHASE_COLUMNS.names}) m(member)),
    entries AS (SELECT file_id, member, unnest(map_keys(cells)) AS row_index, unnest(map_values(cells)) ->> '$' AS cell
                FROM members),
    t AS (SELECT file_id, row_index, {", ".join(_BY_MEMBER)} FROM entries GROUP BY ALL)
    SELECT file_id, row_index, {_TYPED_PURCHASE} FROM t
"""
