"""Parse records and fields from CSV text stored in a column rather than a file.

Commas separate fields, and LF or CRLF ends a record. A field that starts with a quote extends to
its closing quote and may contain commas, line breaks and doubled quotes. Other quotes and all
backslashes are literal, and nothing is trimmed. An unclosed quote extends to the end of the text.

The patterns use possessive quantifiers, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit, when

from sluiceway.functions.cells import quoted

_QUOTED_PART = r'(?:"(?:[^"]++|"")*+"?)?+'
_FIELD = _QUOTED_PART + r"(?:[^,\r\n]++|\r(?!\n))*+"
# Fast path: most records are a single line without quotes and need no field-by-field matching.
_PLAIN_LINE = r'[^"\r\n]++(?=\r?\n)'
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_PLAIN_LINE}|{_FIELD}(?:,{_FIELD})*+)"
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'


def _fields(record_expr: str) -> str:
    return rf"""
        CASE WHEN contains({record_expr}, '"')
             THEN transform(regexp_extract_all(concat(',', {record_expr}), r',({_QUOTED_PART}[^,]*+)'),
                            f -> if(startswith(f, '"'), regexp_replace(f, r'\A"|"("?)', '$1'), f))
             WHEN {record_expr} != '' THEN split({record_expr}, ',')
        END"""


def _records(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, r'{_NEXT_RECORD}')"


def records(name: str) -> Column:
    """Split CSV text into an array of records, including the header and skipping empty lines."""
    return expr(_records(quoted(name)))


def fields(name: str) -> Column:
    """Split one record into an array of fields, stripping their enclosing quotes."""
    return expr(_fields(quoted(name)))


def parse_header(name: str) -> Column:
    """Return the fields of the first record, or null if the text has no records."""
    return expr(_fields(f"regexp_extract({quoted(name)}, r'{_NEXT_RECORD}')"))


def parse_records(name: str) -> Column:
    """Parse CSV text into one array of fields per record, starting with the header."""
    return expr(f"transform({_records(quoted(name))}, line -> {_fields('line')})")


def ends_inside_quotes(name: str, entered: bool = False) -> Column:
    """Return true if a line ends inside a quoted field. Set ``entered`` if the line starts inside one."""
    line = col(quoted(name))
    normalized_line = concat(lit('"'), line) if entered else line
    is_closed = normalized_line.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")
    return when(line.contains('"'), ~is_closed).otherwise(entered)
