"""DuckDB reference queries that define the expected results of the workflow reports."""

from sluiceway.plans.sql import seconds_between

_ATTEMPTS = "(SELECT DISTINCT * FROM task_attempts)"

_TASK_RUNS = f"""(
    SELECT dag_id, execution_date, task_id, max(try_number) AS try_number,
        last(coalesce(state, '') ORDER BY try_number) AS last_state,
        last({seconds_between("started_at", "ended_at")} ORDER BY try_number) AS last_seconds,
        min(ended_at) FILTER (state = 'success') AS succeeded_at, min(ended_at) FILTER (state = 'failed') AS failed_at,
        count(*) FILTER (state = 'failed') AS failures, min(started_at) AS first_start, max(ended_at) AS last_end,
        sum({seconds_between("started_at", "ended_at")}) FILTER (state = 'failed' AND ended_at >= started_at) AS lost_seconds
    FROM {_ATTEMPTS} GROUP BY ALL)"""

ASSESSED = f"""(
    SELECT r.*, coalesce(t.sla_seconds, default_sla_seconds) AS sla,
        if(t.sla_seconds IS NULL, 'dag', 'task') AS sla_level,
        execution_date + to_seconds(sla) AS deadline,
        coalesce(succeeded_at, TIMESTAMPTZ '2024-02-01 00:00:00+00') AS finish,
        {seconds_between("deadline", "finish")} AS late_seconds, finish > deadline AS missed
    FROM {_TASK_RUNS} r JOIN dags USING (dag_id) LEFT JOIN dag_tasks t USING (dag_id, task_id)
    WHERE sla IS NOT NULL AND schedule_minutes IS NOT NULL AND last_state != 'skipped')"""

_WHICH_TASK_RUN = """
    'DAG: ' || dag_id, 'Task: ' || task_id,
    'Execution Date: ' || make_timestamp(epoch_us(execution_date))::VARCHAR || '+00:00'
"""

ALERT = f"""
    dag_id, execution_date, task_id, try_number, alert_email AS recipient, 'Failed for Task: ' || task_id AS subject,
    concat_ws(chr(10), {_WHICH_TASK_RUN}) AS body
"""

_LINKS = "(SELECT DISTINCT dag_id, unnest(upstream) AS parent, task_id FROM dag_tasks)"
_INPUTS = "(FROM (SELECT DISTINCT dag_id, unnest(trigger_datasets) AS dataset FROM dags) WHERE dataset IS NOT NULL)"
_OUTPUTS = """(FROM (SELECT DISTINCT dag_id, unnest(outlets) AS dataset FROM dag_tasks SEMI JOIN dags USING (dag_id))
               WHERE dataset IS NOT NULL)"""


def _to_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def _peak_overlap(key: str, start: str, end: str, duration_alias: str) -> str:
    return f"""
        WITH steps AS (SELECT {key}, unnest([{start}, {end}]) AS instant, unnest([1, -1]) AS step
                       FROM {_ATTEMPTS} WHERE {key} IS NOT NULL AND {end} > {start}),
        loads AS (SELECT {key}, instant, sum(sum(step)) OVER w::BIGINT AS running, lead(instant) OVER w AS until
                  FROM steps GROUP BY {key}, instant WINDOW w AS (PARTITION BY {key} ORDER BY instant))
        SELECT {key}, max(running) AS peak, first(instant ORDER BY running DESC, instant) AS peak_at,
            sum({seconds_between("instant", "until")}) FILTER (running > 0) AS {duration_alias}
        FROM loads GROUP BY {key}
    """


SLA_MISSES = f"""
    SELECT dag_id, execution_date, task_id, sla AS sla_seconds, sla_level, deadline, succeeded_at, late_seconds
    FROM {ASSESSED} WHERE missed
"""

SLA_MISS_NOTICES = f"""
    SELECT dag_id, execution_date, task_id, alert_email AS recipient,
        'SLA MISSED ' || upper(sla_level) || ' LEVEL' AS subject,
        concat_ws(chr(10), {_WHICH_TASK_RUN}, 'Expected Duration: ' || sla || ' s',
                  'Actual Duration: ' ||
                  coalesce(last_seconds::DECIMAL(24, 6)::DECIMAL(20, 3) || ' s', 'unknown')) AS body
    FROM {ASSESSED} JOIN dags USING (dag_id) WHERE missed
"""

SLA_BLOCKING_TASKS = f"""
    SELECT m.dag_id, m.execution_date, m.task_id, deadline, parent AS blocking_task_id, b.succeeded_at AS unblocked_at,
        b.task_id IS NOT NULL AS is_logged
    FROM {ASSESSED} m JOIN {_LINKS} USING (dag_id, task_id)
    LEFT JOIN {_TASK_RUNS} b ON b.dag_id = m.dag_id AND b.execution_date = m.execution_date AND b.task_id = parent
    WHERE missed AND parent IS NOT NULL AND b.last_state IS DISTINCT FROM 'skipped'
        AND coalesce(b.succeeded_at > deadline, true)
"""

SLA_MISS_SUMMARY = f"""
    SELECT dag_id, task_id, {_to_date("execution_date")} AS day, count(*) AS checked, count(*) FILTER (missed) AS misses,
        sla AS expected_seconds, max(late_seconds) FILTER (missed) AS max_late_seconds,
        max(last_seconds) FILTER (missed) AS max_actual_seconds
    FROM {ASSESSED} GROUP BY ALL
"""

SLA_MISS_CAUSES = f"""
    SELECT dag_id,
        CASE WHEN succeeded_at IS NULL THEN 'unfinished' WHEN first_start > deadline THEN 'late_start'
             WHEN failed_at < finish THEN 'failed_first' ELSE 'ran_over' END AS cause,
        count(*) AS misses, max(late_seconds) AS max_late_seconds
    FROM {ASSESSED} WHERE missed GROUP BY ALL
"""

SLA_MISS_STREAKS = f"""
    SELECT dag_id, task_id, min(execution_date) AS first_date, max(execution_date) AS last_date, count(*) AS misses,
        recovered_date
    FROM (SELECT *, min(execution_date) FILTER (NOT missed) OVER (
                        PARTITION BY dag_id, task_id ORDER BY execution_date DESC) AS recovered_date FROM {ASSESSED})
    WHERE missed GROUP BY ALL
"""

FAILURE_ALERTS = f"""
    SELECT {ALERT} FROM {_TASK_RUNS} LEFT JOIN dags USING (dag_id)
    WHERE last_state = 'failed' AND try_number > coalesce(retries, 1)
"""

RETRY_OUTCOMES = f"""
    SELECT dag_id, task_id, count(*) AS task_runs, count(*) FILTER (failures > 0) AS with_failure,
        count(*) FILTER (failures > 0 AND last_state = 'success') AS recovered,
        coalesce(sum(lost_seconds), 0) AS failed_seconds
    FROM {_TASK_RUNS} GROUP BY ALL
"""

FAILURE_ROOT_CAUSES = f"""
    WITH RECURSIVE stopped AS (SELECT *, count(*) OVER (PARTITION BY dag_id, execution_date) AS size
                               FROM {_TASK_RUNS} WHERE last_state IN ('failed', 'upstream_failed')),
    walks(dag_id, execution_date, blocked, task_id, state, hops) AS (
        SELECT dag_id, execution_date, task_id, task_id, last_state, 0 FROM stopped WHERE last_state != 'failed'
        UNION
        SELECT w.dag_id, w.execution_date, blocked, parent, last_state, hops + 1
        FROM walks w JOIN {_LINKS} l USING (dag_id, task_id)
        JOIN stopped s ON s.dag_id = w.dag_id AND s.execution_date = w.execution_date AND s.task_id = parent
        WHERE state != 'failed' AND hops < size)
    SELECT dag_id, execution_date, blocked AS task_id, count(DISTINCT w.task_id) FILTER (state = 'failed') AS roots,
        first(w.task_id ORDER BY w.hops, w.task_id) FILTER (state = 'failed') AS root_task_id,
        min(w.hops) FILTER (state = 'failed') AS hops
    FROM walks w GROUP BY dag_id, execution_date, blocked
"""

DAG_RUN_OUTCOMES = f"""
    SELECT dag_id, execution_date, if(unfinished > 0, 'running', if(failed > 0, 'failed', 'success')) AS outcome,
        * EXCLUDE (dag_id, execution_date)
    FROM (SELECT dag_id, execution_date, count(*) FILTER (last_state = 'success') AS succeeded,
              count(*) FILTER (last_state IN ('failed', 'upstream_failed')) AS failed,
              count(*) FILTER (last_state = 'skipped') AS skipped,
              count(*) - succeeded - failed - skipped AS unfinished,
              min(first_start) AS started_at, max(last_end) AS ended_at
          FROM {_TASK_RUNS} GROUP BY dag_id, execution_date)
"""

MISSED_SCHEDULE_SLOTS = f"""
    WITH gaps AS (
        SELECT dag_id, lag(execution_date) OVER (PARTITION BY dag_id ORDER BY execution_date) AS previous_date,
            execution_date AS next_date
        FROM task_attempts WHERE run_type = 'scheduled' GROUP BY dag_id, execution_date)
    SELECT gaps.*,
        (ceil({seconds_between("previous_date", "next_date")} / (60.0 * schedule_minutes)) - 1)::BIGINT AS missed_slots
    FROM gaps JOIN (FROM dags WHERE schedule_minutes > 0) USING (dag_id) WHERE missed_slots > 0
"""

BRANCH_CHOICE_SHARES = f"""
    SELECT b.dag_id, b.task_id AS branch_task_id, l.task_id AS follower_task_id, count(d.task_id) AS decisions,
        count(f.task_id) AS taken, taken / nullif(decisions, 0) AS share
    FROM dag_tasks b JOIN {_LINKS} l ON l.dag_id = b.dag_id AND l.parent = b.task_id
    LEFT JOIN {_TASK_RUNS} d ON d.dag_id = b.dag_id AND d.task_id = b.task_id AND d.last_state = 'success'
    LEFT JOIN {_TASK_RUNS} f ON f.dag_id = b.dag_id AND f.task_id = l.task_id AND f.execution_date = d.execution_date
        AND f.last_state != 'skipped'
    WHERE b.task_kind = 'branch' GROUP BY b.dag_id, b.task_id, l.task_id
"""

RUN_CRITICAL_PATH = f"""
    WITH RECURSIVE finished AS (SELECT dag_id, execution_date, task_id, succeeded_at AS finished_at
                                FROM {_TASK_RUNS} WHERE succeeded_at IS NOT NULL),
    path AS (
        SELECT dag_id, execution_date, 0 AS steps_back, first(task_id ORDER BY f.finished_at DESC, task_id) AS task_id,
            max(f.finished_at) AS finished_at
        FROM finished f GROUP BY dag_id, execution_date
        UNION ALL
        SELECT p.dag_id, p.execution_date, steps_back + 1, first(parent ORDER BY f.finished_at DESC, parent),
            max(f.finished_at)
        FROM path p JOIN {_LINKS} l USING (dag_id, task_id)
        JOIN finished f ON f.dag_id = p.dag_id AND f.execution_date = p.execution_date AND f.task_id = parent
        WHERE f.finished_at < p.finished_at GROUP BY ALL)
    SELECT * EXCLUDE (since), {seconds_between("since", "finished_at")} AS added_seconds
    FROM (SELECT *, lead(finished_at, 1, execution_date) OVER (PARTITION BY dag_id, execution_date ORDER BY steps_back)
                    AS since FROM path)
"""

WORKER_QUEUE_LOAD = f"""
    SELECT worker, a.queue, {_to_date("started_at")} AS day, count(*) AS attempts,
        count(*) FILTER (state = 'failed') AS failures, count(*) FILTER (t.queue != a.queue) AS misrouted,
        avg({seconds_between("queued_at", "started_at")}) FILTER (started_at >= queued_at) AS mean_wait_seconds
    FROM {_ATTEMPTS} a LEFT JOIN dag_tasks t USING (dag_id, task_id)
    WHERE worker IS NOT NULL AND a.queue IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL
"""

WORKER_PEAK_CONCURRENCY = _peak_overlap(
    "worker", "started_at", "ended_at", "busy_seconds"
)

_END_OF_WAIT = """(CASE WHEN started_at IS NOT NULL OR state IS NULL OR state = 'queued'
                        THEN least(started_at, TIMESTAMPTZ '2024-02-01 00:00:00+00') END)"""

QUEUE_PEAK_BACKLOG = _peak_overlap(
    "queue", "queued_at", _END_OF_WAIT, "backlog_seconds"
)

DATASET_OVERVIEW = f"""
    WITH made AS (SELECT DISTINCT dag_id, unnest(outlets) AS dataset FROM dag_tasks)
    SELECT dataset, (SELECT count(*) FROM made m WHERE m.dataset = d.dataset) AS producers,
        (SELECT count(*) FROM {_INPUTS} i WHERE i.dataset = d.dataset) AS consumers,
        count(DISTINCT update_id) AS updates, max(updated_at) AS last_updated_at, max(version) AS highest_version
    FROM (SELECT dataset FROM made UNION SELECT dataset FROM {_INPUTS} UNION SELECT dataset FROM dataset_updates) d
    LEFT JOIN dataset_updates USING (dataset) WHERE dataset IS NOT NULL GROUP BY d.dataset
"""

DATASET_VERSION_FAULTS = """
    SELECT u.update_id, u.dataset, u.updated_at, u.version, max(e.version) AS highest_before,
        CASE WHEN u.version IS NULL THEN 'unset' WHEN bool_or(e.version = u.version) THEN 'repeated'
             WHEN u.version < highest_before THEN 'backwards' WHEN u.version > highest_before + 1 THEN 'skipped'
        END AS fault
    FROM dataset_updates u
    LEFT JOIN dataset_updates e ON e.dataset = u.dataset AND (e.updated_at, e.update_id) < (u.updated_at, u.update_id)
    GROUP BY u.update_id, u.dataset, u.updated_at, u.version HAVING fault IS NOT NULL
"""

DATASET_LINEAGE = f"""
    WITH RECURSIVE links AS (SELECT DISTINCT i.dataset AS source, o.dataset AS target
                             FROM {_INPUTS} i JOIN {_OUTPUTS} o USING (dag_id)),
    reached(origin, node, hops) USING KEY (origin, node) AS (
        SELECT DISTINCT source, source, 0 FROM links
        UNION ALL
        SELECT DISTINCT origin, target, hops + 1 FROM reached JOIN links ON source = node
        WHERE NOT EXISTS (FROM recurring.reached known WHERE known.origin = reached.origin AND known.node = target))
    SELECT origin AS upstream_dataset, node AS downstream_dataset, hops FROM reached WHERE hops > 0
"""

DAG_DEPENDENCY_GROUPS = f"""
    WITH RECURSIVE touches AS ({_INPUTS} UNION {_OUTPUTS}),
    links AS (SELECT DISTINCT a.dag_id AS source, b.dag_id AS target FROM touches a JOIN touches b USING (dataset)),
    tied(dag_id, other) AS (SELECT dag_id, dag_id FROM dags
                            UNION SELECT dag_id, target FROM tied JOIN links ON source = other)
    SELECT dag_id, min(other) AS group_id, count(*) AS group_size FROM tied GROUP BY dag_id
"""

TASK_DEPENDENCY_LEVELS = f"""
    WITH RECURSIVE walks(dag_id, origin, node, length, size) AS (
        SELECT dag_id, task_id, task_id, 0, count(*) OVER (PARTITION BY dag_id) FROM dag_tasks
        UNION
        SELECT w.dag_id, origin, task_id, length + 1, size
        FROM walks w JOIN {_LINKS} l ON l.dag_id = w.dag_id AND parent = node WHERE length < size)
    SELECT dag_id, task_id,
        (SELECT nullif(max(length), max(size)) FROM walks w WHERE w.dag_id = t.dag_id AND node = task_id) AS level,
        (SELECT count(DISTINCT node) - 1 FROM walks w WHERE w.dag_id = t.dag_id AND origin = task_id) AS descendants,
        (SELECT count(parent)::INT FROM {_LINKS} l ANTI JOIN dag_tasks p ON p.dag_id = l.dag_id AND p.task_id = parent
         WHERE l.dag_id = t.dag_id AND l.task_id = t.task_id) AS unknown_upstream
    FROM dag_tasks t
"""

_REFRESHES = f"""
    RECURSIVE inputs AS (SELECT *, count(*) OVER (PARTITION BY dag_id)::INT AS required_inputs FROM {_INPUTS}),
    log AS (SELECT *, row_number() OVER (PARTITION BY dag_id ORDER BY updated_at, update_id) AS place
            FROM inputs JOIN (SELECT DISTINCT update_id, dataset, updated_at FROM dataset_updates) USING (dataset)),
    refreshes(dag_id, refresh_no, upto, updates_used) AS (
        SELECT DISTINCT dag_id, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM inputs
        UNION ALL
        SELECT dag_id, refresh_no + 1, max(next_place), max(next_place) - upto
        FROM (SELECT dag_id, refresh_no, upto, dataset, required_inputs, min(place) AS next_place
              FROM refreshes JOIN log USING (dag_id) WHERE place > upto GROUP BY ALL)
        GROUP BY dag_id, refresh_no, upto HAVING count(*) = max(required_inputs))
"""

DATASET_TRIGGER_RUNS = f"""
    WITH {_REFRESHES}
    SELECT dag_id, refresh_no, update_id, updated_at AS due_at, updates_used
    FROM refreshes JOIN log USING (dag_id) WHERE place = upto
"""

DATASET_PENDING_INPUTS = f"""
    WITH {_REFRESHES}
    SELECT dag_id, dataset, count(*) FILTER (place > upto) AS pending_updates, max(updated_at) AS last_updated_at,
        sum((pending_updates > 0)::INT) OVER (PARTITION BY dag_id)::INT AS ready_inputs, inputs.required_inputs
    FROM inputs JOIN (SELECT dag_id, max(upto) AS upto FROM refreshes GROUP BY dag_id) USING (dag_id)
    LEFT JOIN log USING (dag_id, dataset) GROUP BY dag_id, dataset, inputs.required_inputs
"""

RUN_INPUT_VERSIONS = f"""
    SELECT r.dag_id, execution_date, i.dataset, update_id, version,
        {seconds_between("updated_at", "execution_date")} AS age_seconds
    FROM (SELECT DISTINCT dag_id, execution_date FROM task_attempts WHERE run_type = 'dataset') r
    JOIN {_INPUTS} i USING (dag_id)
    LEFT JOIN dataset_updates u ON u.dataset = i.dataset AND updated_at <= execution_date
    QUALIFY row_number() OVER (PARTITION BY r.dag_id, execution_date, i.dataset
                               ORDER BY updated_at DESC, update_id DESC) = 1
"""

MISSED_DATASET_REFRESHES = f"""
    SELECT dag_id, update_id, due_at,
        (SELECT min(execution_date) FROM task_attempts a
         WHERE a.dag_id = d.dag_id AND run_type = 'dataset' AND execution_date >= due_at) AS next_run_at
    FROM (SELECT *, lead(due_at) OVER (PARTITION BY dag_id ORDER BY refresh_no) AS until
          FROM ({DATASET_TRIGGER_RUNS})) d
    WHERE NOT EXISTS (FROM task_attempts a WHERE a.dag_id = d.dag_id AND run_type = 'dataset'
                      AND execution_date >= due_at AND coalesce(execution_date < until, true))
"""

DATASET_UPDATE_PROVENANCE = f"""
    WITH RECURSIVE updates AS (SELECT DISTINCT * FROM dataset_updates),
    reads AS (SELECT update_id, u.dag_id, updated_at, coalesce(min(execution_date), updated_at) AS read_at
              FROM updates u LEFT JOIN task_attempts a
                  ON a.dag_id = u.dag_id AND state = 'success' AND ended_at = updated_at
              GROUP BY update_id, u.dag_id, updated_at),
    parents AS (SELECT r.update_id, first(p.update_id ORDER BY p.updated_at DESC, p.update_id DESC) AS parent
                FROM reads r JOIN {_INPUTS} i USING (dag_id)
                JOIN updates p ON p.dataset = i.dataset AND p.updated_at <= read_at AND p.updated_at < r.updated_at
                GROUP BY r.update_id, i.dataset),
    chains(update_id, source_id, source_at, links) AS (
        SELECT update_id, update_id, updated_at, 0 FROM updates ANTI JOIN parents USING (update_id)
        UNION
        SELECT p.update_id, source_id, source_at, links + 1 FROM chains c JOIN parents p ON parent = c.update_id)
    SELECT update_id, dataset, count(DISTINCT source_id) AS sources,
        first(source_id ORDER BY source_at, source_id) AS oldest_source_id,
        {seconds_between("min(source_at)", "updated_at")} AS data_age_seconds, max(links) AS depth
    FROM updates JOIN chains USING (update_id) GROUP BY update_id, dataset, updated_at
"""
