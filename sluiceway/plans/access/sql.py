"""DuckDB reference queries for the access reports."""

_EVENTS = "(SELECT DISTINCT * FROM access_log)"
_GRANTS = "(SELECT DISTINCT * FROM role_grants WHERE action IS NOT NULL AND resource IS NOT NULL)"

_HELD = """(
    WITH listed AS (SELECT user_id, unnest(role_names) AS role, ['Admin', 'Op', 'User', 'Viewer', 'Public'] AS ladder
                    FROM accounts WHERE is_active)
    SELECT DISTINCT user_id, unnest(coalesce(ladder[list_position(ladder, role):], [role])) AS role_name FROM listed)"""

_COVERS = "g.action = e.action AND (g.resource = e.resource OR (g.resource = 'DAGs' AND e.resource ^@ 'DAG:'))"

EFFECTIVE_PERMISSIONS = f"SELECT DISTINCT user_id, action, resource FROM {_HELD} JOIN {_GRANTS} USING (role_name)"

ACCESS_AUDIT = f"""
    WITH permitted AS ({EFFECTIVE_PERMISSIONS}
                       UNION ALL SELECT NULL, action, resource FROM {_GRANTS} WHERE role_name = 'Public')
    SELECT *, if(EXISTS (FROM permitted g WHERE g.user_id IS NOT DISTINCT FROM e.user_id AND {_COVERS}),
                 'allowed', 'denied') AS decision
    FROM {_EVENTS} e WHERE coalesce(action, '') NOT IN ('login', 'logout')
"""

_EDITED_GRANTS = """(
    FROM role_grants UNION SELECT 'Public', 'read', unnest(['Home', 'DAGs', 'Runs', 'Logs'])
    EXCEPT SELECT 'User', 'edit', 'DAGs')"""

GRANT_CHANGE_IMPACT = f"""
    SELECT event_id, user_id, action, resource, if(decision = 'allowed', 'gained', 'lost') AS effect
    FROM (({ACCESS_AUDIT.replace("role_grants", _EDITED_GRANTS)}) EXCEPT ({ACCESS_AUDIT}))
"""

GRANT_USAGE = f"""
    SELECT role_name, g.action, g.resource, count(DISTINCT h.user_id) AS holders, count(DISTINCT e.user_id) AS used_by,
        count(event_id) AS uses, max(ts) AS last_used
    FROM {_GRANTS} g LEFT JOIN {_HELD} h USING (role_name) LEFT JOIN {_EVENTS} e ON e.user_id = h.user_id AND {_COVERS}
    GROUP BY ALL
"""

DAG_ACCESS_COUNTS = f"""
    WITH asked AS (SELECT dag_id, unnest(['read', 'edit', 'delete']) AS action FROM dags),
    allowed AS (SELECT dag_id, action, user_id, bool_and(resource != 'DAGs') AS object_only
                FROM (SELECT *, unnest(['DAGs', 'DAG:' || dag_id]) AS resource FROM asked)
                JOIN ({EFFECTIVE_PERMISSIONS}) USING (action, resource) GROUP BY ALL)
    SELECT dag_id, action, count(user_id) AS allowed_users, count(*) FILTER (object_only) AS object_only_users
    FROM asked LEFT JOIN allowed USING (dag_id, action) GROUP BY ALL
"""

ACCOUNT_REVIEW = f"""
    SELECT user_id, coalesce(granted, 0) AS permissions, last_seen,
        CASE WHEN is_active IS NOT TRUE AND last_seen IS NOT NULL THEN 'inactive_but_used'
             WHEN is_active IS NOT TRUE THEN 'inactive' WHEN permissions = 0 THEN 'no_permissions'
             WHEN last_seen IS NULL THEN 'never_used' ELSE 'ok' END AS finding
    FROM accounts
    LEFT JOIN (SELECT user_id, count(*) AS granted FROM ({EFFECTIVE_PERMISSIONS}) GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT user_id, max(ts) AS last_seen FROM access_log GROUP BY ALL) USING (user_id)
"""

LOGIN_COUNTS = f"""
    SELECT user_id, username, count(event_id) AS logins, max(ts) AS last_login
    FROM accounts FULL JOIN (FROM {_EVENTS} WHERE action = 'login' AND user_id IS NOT NULL) USING (user_id) GROUP BY ALL
"""

LOGIN_SESSIONS = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (action = 'login') OVER (PARTITION BY user_id ORDER BY ts, event_id) AS login_no
        FROM {_EVENTS} WHERE user_id IS NOT NULL),
    inside AS (
        FROM numbered WHERE login_no > 0
        QUALIFY count(*) FILTER (action = 'logout') OVER (
            PARTITION BY user_id, login_no ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0)
    SELECT max(event_id) FILTER (action = 'login') AS login_event_id, user_id,
        min(ts) AS started_at, max(ts) AS ended_at,
        count(*) FILTER (coalesce(action, '') NOT IN ('login', 'logout')) AS actions,
        count(*) FILTER (action = 'logout') > 0 AS logged_out
    FROM inside GROUP BY user_id, login_no
"""

_HEIGHT = (
    "coalesce(list_position(['Public', 'Viewer', 'User', 'Op', 'Admin'], {}), 0)::INT"
)

REDUNDANT_GRANTS = f"""
    SELECT e.*, g.role_name AS covering_role, g.resource AS covering_resource
    FROM {_GRANTS} e JOIN {_GRANTS} g ON {_COVERS}
    WHERE if(g.role_name = e.role_name, g.resource != e.resource,
             {_HEIGHT.format("g.role_name")} BETWEEN 1 AND {_HEIGHT.format("e.role_name")})
    QUALIFY row_number() OVER (PARTITION BY e.role_name, e.action, e.resource
                               ORDER BY {_HEIGHT.format("g.role_name")}, g.resource = e.resource) = 1
"""

LEAST_PRIVILEGE_ROLES = f"""
    WITH heights AS (SELECT *, {_HEIGHT.format("role_name")} AS height FROM {_HELD}),
    needs AS (SELECT user_id, min(height) AS need
              FROM {_EVENTS} e JOIN heights h USING (user_id)
              JOIN {_GRANTS} g ON g.role_name = h.role_name AND {_COVERS}
              GROUP BY user_id, event_id)
    SELECT user_id, arg_max(role_name, height) AS held_role, max(role_name) FILTER (height = need) AS needed_role,
        max(height) - coalesce(max(need), 0) AS spare_steps
    FROM heights LEFT JOIN (SELECT user_id, max(need) AS need FROM needs GROUP BY user_id) USING (user_id)
    WHERE height > 0 GROUP BY user_id
"""
