"""Reference SQL of the jobs over file versions."""

REUPLOAD_CHANGES_SQL = """
WITH versions AS (
    SELECT file_id, lag(file_id) OVER (PARTITION BY account_id, path ORDER BY uploaded_at, file_id) AS previous_file_id
    FROM data_files
),
counts AS (SELECT file_id, line, count(*) AS n FROM text_lines GROUP BY ALL),
sides AS (
    SELECT v.file_id, line, n AS now, 0 AS earlier FROM versions v JOIN counts c ON c.file_id = v.file_id
    UNION ALL
    SELECT v.file_id, line, 0, n FROM versions v JOIN counts c ON c.file_id = v.previous_file_id
),
both_sides AS (SELECT file_id, line, sum(now) AS now, sum(earlier) AS earlier FROM sides GROUP BY ALL)
SELECT v.file_id, v.previous_file_id, coalesce(sum(least(now, earlier)), 0)::BIGINT AS n_kept,
       coalesce(sum(now - least(now, earlier)), 0)::BIGINT AS n_added,
       coalesce(sum(earlier - least(now, earlier)), 0)::BIGINT AS n_removed
FROM versions v LEFT JOIN both_sides b ON b.file_id = v.file_id
WHERE v.previous_file_id IS NOT NULL GROUP BY ALL
"""
