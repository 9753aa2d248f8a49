"""Reference SQL (DuckDB dialect) for the jobs in ``weft.plans.jobs``.

Each constant states, over the tables registered as views under their own
names, what the job of the same name returns; the tests compare the two.
"""

# The latest usable status update of each task (greatest at, then update_id).
CURRENT_STATUS_CTE = """
latest AS (
    SELECT task_id, arg_max(status, ("at", update_id)) AS update_status, max("at") AS last_at,
           count(DISTINCT update_id) AS n_updates
    FROM status_updates WHERE "at" IS NOT NULL GROUP BY task_id
),
current AS (
    SELECT t.*, l.update_status, coalesce(l.update_status, t.status) AS current_status, l.last_at, l.n_updates
    FROM job_tasks t LEFT JOIN latest l ON t.task_id = l.task_id
)"""

TASK_DURATIONS_SQL = """
SELECT account_id, status, count(*) AS n_tasks,
       avg((epoch_us(ended_at) - epoch_us(submitted_at)) / 1e6) AS avg_secs,
       max((epoch_us(ended_at) - epoch_us(submitted_at)) / 1e6) AS max_secs
FROM job_tasks
WHERE coalesce(is_deleted, false) = false AND status IN ('Success', 'Fail') AND ended_at IS NOT NULL
GROUP BY account_id, status
"""

ACCOUNT_ACTIVITY_SQL = """
SELECT a.account_id, a.login, count(t.task_id) AS n_submitted,
       count(*) FILTER (WHERE t.status = 'Success') AS n_success,
       count(*) FILTER (WHERE t.status = 'Fail') AS n_fail,
       count(*) FILTER (WHERE t.is_deleted) AS n_deleted,
       min(t.submitted_at) AS first_submitted, max(t.submitted_at) AS last_submitted
FROM accounts a LEFT JOIN job_tasks t ON a.account_id = t.account_id
GROUP BY a.account_id, a.login
"""

FAILURE_REASONS_SQL = r"""
WITH f AS (
    SELECT regexp_full_match(log, 'node (.+?) \((.+?)\) failed: (.*)', 's') AS m, log FROM job_tasks
    WHERE status = 'Fail'
)
SELECT CASE WHEN m THEN regexp_extract(log, '^node (.+?) \((.+?)\) failed: (.*)$', 2, 's') END AS node_type,
       CASE WHEN m THEN regexp_extract(log, '^node (.+?) \((.+?)\) failed: (.*)$', 3, 's') ELSE log END AS reason,
       count(*) AS n_tasks
FROM f GROUP BY ALL
"""

STUCK_TASKS_SQL = f"""
WITH {CURRENT_STATUS_CTE},
now AS (SELECT max(received_at) AS now FROM status_updates)
SELECT task_id, account_id, current_status AS status, last_at,
       (epoch_us(now) - epoch_us(last_at)) / 3600e6 AS hours_silent
FROM current, now
WHERE coalesce(is_deleted, false) = false
  AND (current_status = 'running' OR starts_with(current_status, 'running step:'))
  AND last_at IS NOT NULL AND epoch_us(now) - epoch_us(last_at) > 24 * 3600e6
"""

DAILY_SUCCESS_RATE_SQL = """
SELECT CAST(submitted_at AS DATE) AS day, count(*) AS n_submitted,
       count(*) FILTER (WHERE status = 'Success') AS n_success,
       count(*) FILTER (WHERE status = 'Fail') AS n_fail,
       CASE WHEN count(*) FILTER (WHERE status IN ('Success', 'Fail')) > 0
            THEN count(*) FILTER (WHERE status = 'Success')
                 / count(*) FILTER (WHERE status IN ('Success', 'Fail')) END AS success_rate
FROM job_tasks WHERE coalesce(is_deleted, false) = false GROUP BY ALL
"""

ACCOUNT_SESSIONS_SQL = """
WITH g AS (
    SELECT account_id, submitted_at,
           CASE WHEN lag(submitted_at) OVER w IS NULL
                  OR epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w) > 30 * 60e6
                THEN 1 ELSE 0 END AS new_session
    FROM job_tasks WINDOW w AS (PARTITION BY account_id ORDER BY submitted_at)
),
s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY account_id ORDER BY submitted_at
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM g
)
SELECT account_id, min(submitted_at) AS session_start, max(submitted_at) AS session_end, count(*) AS n_tasks
FROM s GROUP BY account_id, sid
"""

UPSERT_FILE_CATALOG_SQL = """
SELECT account_id, path, file_id, uploaded_at, kind, separator,
       count(*) OVER (PARTITION BY account_id, path) AS versions
FROM data_files
QUALIFY row_number() OVER (PARTITION BY account_id, path ORDER BY uploaded_at DESC, file_id DESC) = 1
"""

ACCOUNT_STORAGE_USAGE_SQL = """
WITH cur AS (
    SELECT account_id, arg_max(file_id, (uploaded_at, file_id)) AS file_id FROM data_files GROUP BY account_id, path
),
files AS (
    SELECT c.account_id, count(DISTINCT c.file_id) AS n_files, count(l.line_id) AS n_lines
    FROM cur c LEFT JOIN text_lines l ON c.file_id = l.file_id GROUP BY c.account_id
),
folders AS (
    SELECT account_id, count(*) AS folder_files_count, sum(octet_length(encode(content))) AS folder_bytes
    FROM folder_files GROUP BY account_id
)
SELECT a.account_id, coalesce(n_files, 0) AS n_files, coalesce(n_lines, 0) AS n_lines,
       coalesce(folder_files_count, 0) AS folder_files_count, CAST(coalesce(folder_bytes, 0) AS BIGINT) AS folder_bytes
FROM accounts a LEFT JOIN files f ON a.account_id = f.account_id LEFT JOIN folders d ON a.account_id = d.account_id
"""

# Model save requests with acceptance: known type, and first on its path.
RESOLVED_SAVES_CTE = """
resolved AS (
    SELECT *, CASE
        WHEN model_type NOT IN ('kmeans', 'fpgrowth', 'logistic-regression', 'word2vec', 'decision-tree',
                                'svm', 'naive-bayes') THEN 'unknown_type'
        WHEN row_number() OVER (
                PARTITION BY account_id, path,
                    model_type IN ('kmeans', 'fpgrowth', 'logistic-regression', 'word2vec', 'decision-tree',
                                   'svm', 'naive-bayes')
                ORDER BY requested_at, save_id) = 1 THEN 'ok'
        ELSE 'path_exists' END AS reason
    FROM model_saves
)"""

RESOLVE_MODEL_SAVES_SQL = f"""
WITH {RESOLVED_SAVES_CTE}
SELECT save_id, reason = 'ok' AS accepted, reason FROM resolved
"""

MODEL_TYPE_MONTHLY_SQL = f"""
WITH {RESOLVED_SAVES_CTE}
SELECT strftime(requested_at, '%Y-%m') AS month, model_type, count(*) AS n_saves
FROM resolved WHERE reason = 'ok' GROUP BY ALL
"""

LATEST_STEP_PREVIEWS_SQL = """
SELECT task_id, step, preview_id, data FROM step_previews
QUALIFY row_number() OVER (PARTITION BY task_id, step ORDER BY preview_id DESC) = 1
"""

TASK_STEP_TIMELINE_SQL = """
WITH u AS (SELECT DISTINCT * FROM status_updates WHERE "at" IS NOT NULL),
t AS (
    SELECT *, (epoch_us(lead("at") OVER (PARTITION BY task_id ORDER BY "at", update_id)) - epoch_us("at")) / 1e6
              AS secs_to_next
    FROM u
)
SELECT task_id, update_id, substr(status, 14) AS step, "at" AS started_at, secs_to_next
FROM t WHERE starts_with(status, 'running step:')
"""

REQUEUE_INTERRUPTED_TASKS_SQL = f"""
WITH {CURRENT_STATUS_CTE}
SELECT task_id, account_id, submitted_at, current_status AS status,
       row_number() OVER (ORDER BY submitted_at, task_id) AS queue_pos
FROM current
WHERE coalesce(is_deleted, false) = false
  AND (current_status IN ('waiting', 'running') OR starts_with(current_status, 'running step:'))
"""

STORED_MODEL_USAGE_SQL = f"""
WITH {RESOLVED_SAVES_CTE}
SELECT s.save_id, s.account_id, s.path, s.model_type,
       count(l.load_id) FILTER (l.model_type = s.model_type) AS n_loads,
       count(l.load_id) FILTER (l.model_type <> s.model_type) AS n_refused,
       max(l.requested_at) FILTER (l.model_type = s.model_type) AS last_loaded_at
FROM resolved s LEFT JOIN model_loads l
  ON l.account_id = s.account_id AND l.path = s.path AND l.requested_at >= s.requested_at
WHERE s.reason = 'ok' GROUP BY ALL
"""
