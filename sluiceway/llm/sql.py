"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

# One row per word of each document, with its 1-based position.
_TOKENS = """(SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
              FROM (SELECT doc_id, {} AS words FROM documents))"""


def _word_windows_sql(width: int, text: str = "text") -> str:
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER onward" for offset in range(width)
    )
    return f"""(SELECT *, concat_ws(' ', {lead_exprs}) AS words FROM {_TOKENS.format(_WORDS.format(text))}
                WINDOW onward AS (PARTITION BY doc_id ORDER BY place))"""


SUBSTRING_DEDUP = f"""
    WITH windows AS MATERIALIZED {_word_windows_sql(13)},
    copied AS (FROM windows WHERE place + 12 <= n QUALIFY min(doc_id) OVER (PARTITION BY words) < doc_id),
    removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS goes FROM copied)
    SELECT doc_id, count(word) AS n_words, count(goes) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (goes IS NULL), '')) AS kept_sha256
    FROM documents LEFT JOIN windows USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DEDUP = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
        FROM (SELECT DISTINCT doc_id, words FROM {_word_windows_sql(5, _LOWERED)} WHERE place + 4 <= n OR place = 1)),
    links AS (SELECT a.doc_id AS source, b.doc_id AS target FROM shingles a JOIN shingles b USING (words)
              GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (SELECT doc_id, doc_id FROM documents
                               UNION SELECT doc_id, target FROM reached JOIN links ON source = other)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
        min(other) AS component_id, component_id = doc_id AS kept
    FROM reached r GROUP BY doc_id
"""

WARC_ROUND_TRIP = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits
                      FROM pages),
    placed AS (SELECT *, nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes,
        array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, place, 5))::INT + 1, 1)
                         FOR place IN range(1, 160, 5)], '') AS payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM placed
"""
