"""Reference SQL (DuckDB dialect) for the streaming jobs' final results."""

from weft.plans.jobs_sql import CURRENT_STATUS_CTE
from weft.plans.lines_sql import READ_DELIMITED_SQL

STATUS_COUNTS_HOURLY_STREAM_SQL = """
SELECT date_trunc('hour', "at") AS window_start,
       CASE WHEN starts_with(status, 'running step:') THEN 'step' ELSE status END AS class,
       count(*) AS n_updates
FROM (SELECT DISTINCT * FROM status_updates WHERE "at" IS NOT NULL)
GROUP BY ALL
"""

APPLY_STATUS_UPDATES_SQL = f"""
WITH {CURRENT_STATUS_CTE}
SELECT task_id, current_status AS status,
       CASE WHEN update_status IS NULL THEN ended_at
            WHEN current_status IN ('Success', 'Fail') THEN last_at END AS ended_at,
       coalesce(n_updates, 0) AS n_updates, last_at
FROM current
"""

INGEST_TEXT_LINES_STREAM_SQL = READ_DELIMITED_SQL
