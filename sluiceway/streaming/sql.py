"""DuckDB reference query for the final output of the all-inputs refresh."""

from sluiceway.plans.sales.sql import JOINED, PAIRS, REFRESHES

STREAM_REFRESH_JOIN = f"""
    WITH {REFRESHES}
    SELECT upto::INT AS refresh_round, {JOINED} FROM {PAIRS}
    JOIN (SELECT max(upto) AS upto FROM refreshes WHERE version > 0) ON greatest(c.batch_no, p.batch_no) <= upto
"""
