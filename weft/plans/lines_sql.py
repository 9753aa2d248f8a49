"""Reference SQL (DuckDB dialect) for the jobs in ``weft.plans.lines``.

Each constant states, over the tables registered as views under their own
names, what the job of the same name returns. The tests run both and compare
the results; the SQL is a specification, not how the jobs run.
"""

# Lines of catalogued files, split on the file's literal separator.
PARSED_LINES_CTE = """
parsed AS (
    SELECT l.line_id, l.file_id, l.line_no, l.line, f.kind, f.separator,
           string_split(l.line, f.separator) AS fields
    FROM text_lines l JOIN data_files f ON l.file_id = f.file_id
)"""

# A field that parses as a float.
FLOAT_RE = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)\s*$"

# The float value of a field accepted by FLOAT_RE (signed nan included).
FLOAT_VALUE = r"""CASE WHEN regexp_matches(lower(x), '^\s*[+-]?nan\s*$') THEN 'nan'::DOUBLE
      ELSE CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DOUBLE) END"""

READ_DELIMITED_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, file_id, line_no, fields FROM parsed
"""

READ_FOLDER_SQL = """
SELECT blob_id, folder, name, string_split(replace(content, chr(10), ''), ',') AS fields
FROM folder_files WHERE content <> ''
"""

MAP_ROWS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, CAST(len(fields) AS INTEGER) AS n_fields, fields[1] AS first_field,
       fields[len(fields)] AS last_field, CAST(length(line) AS INTEGER) AS n_chars
FROM parsed
"""

FILTER_ROWS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, file_id, fields FROM parsed WHERE len(fields) > 2
"""

SLICE_COLUMNS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id,
       CASE WHEN len(fields) <= 2 THEN []::VARCHAR[] ELSE fields[2:len(fields) - 1] END AS fields
FROM parsed
"""

DISTINCT_ITEMS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, list_sort(list_distinct(fields)) AS items FROM parsed WHERE kind = 'basket'
"""

COERCE_NONE_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, fields FROM parsed
"""

COERCE_INT_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, list_transform(fields, lambda x: TRY_CAST(x AS BIGINT)) AS values
FROM parsed
WHERE list_bool_and(list_transform(fields, lambda x: regexp_full_match(x, '[0-9]+')
                                               AND TRY_CAST(x AS BIGINT) IS NOT NULL))
"""

COERCE_FLOAT_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, list_transform(fields, lambda x: {FLOAT_VALUE}) AS values
FROM parsed
WHERE list_bool_and(list_transform(fields, lambda x: regexp_matches(x, '{FLOAT_RE}')))
"""

DISTINCT_VALUES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT DISTINCT fields[1] AS value FROM parsed WHERE kind = 'table'
"""

SORT_FIELD_ASC_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, fields[1] AS sort_value,
       row_number() OVER (ORDER BY fields[1] ASC, line_id ASC) AS pos
FROM parsed WHERE kind = 'table'
"""

SORT_FIELD_DESC_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, fields[1] AS sort_value,
       row_number() OVER (ORDER BY fields[1] DESC, line_id ASC) AS pos
FROM parsed WHERE kind = 'table'
"""

SAMPLE_BY_KEY_SQL = """
SELECT line_id, line FROM text_lines
WHERE CAST(('0x' || substr(md5('666:' || CAST(line_id AS VARCHAR)), 1, 8)) AS UBIGINT)
      < 0.1 * 4294967296
"""

CACHE_REUSE_SQL = COERCE_NONE_SQL

FILE_PROFILE_SQL = f"""
WITH {PARSED_LINES_CTE},
stats AS (
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE line = '') AS n_blank,
           min(len(fields)) AS min_fields, max(len(fields)) AS max_fields,
           count(DISTINCT line) AS n_distinct
    FROM parsed GROUP BY file_id
)
SELECT f.file_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_blank, 0) AS n_blank,
       CAST(min_fields AS INTEGER) AS min_fields, CAST(max_fields AS INTEGER) AS max_fields,
       coalesce(n_distinct, 0) AS n_distinct
FROM data_files f LEFT JOIN stats s ON f.file_id = s.file_id
"""

CATALOG_CONSISTENCY_SQL = """
SELECT 'file_without_lines' AS kind, file_id AS id FROM data_files
WHERE file_id NOT IN (SELECT file_id FROM text_lines)
UNION ALL
SELECT 'line_without_file' AS kind, line_id AS id FROM text_lines
WHERE file_id NOT IN (SELECT file_id FROM data_files)
"""

PREVIEW_FILE_HEADS_SQL = f"""
WITH {PARSED_LINES_CTE},
ranked AS (
    SELECT file_id, CAST(row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS INTEGER) AS rank,
           line_no, fields
    FROM parsed
)
SELECT * FROM ranked WHERE rank <= 3
"""

DUPLICATE_LINES_PER_FILE_SQL = """
SELECT file_id, line, count(*) AS n, min(line_no) AS first_line_no
FROM text_lines GROUP BY file_id, line HAVING count(*) >= 2
"""

TOP_BASKET_ITEMS_SQL = f"""
WITH {PARSED_LINES_CTE},
items AS (SELECT line_id, unnest(list_distinct(fields)) AS item FROM parsed WHERE kind = 'basket'),
counts AS (SELECT item, count(*) AS n_baskets FROM items GROUP BY item)
SELECT CAST(row_number() OVER (ORDER BY n_baskets DESC, item ASC) AS INTEGER) AS rank, item, n_baskets
FROM counts QUALIFY rank <= 20
"""

SENTENCE_TOKEN_COUNTS_SQL = f"""
WITH {PARSED_LINES_CTE},
tokens AS (SELECT line_id, unnest(fields) AS token FROM parsed WHERE kind = 'sentence')
SELECT token, count(*) AS n, count(DISTINCT line_id) AS n_lines
FROM tokens WHERE token <> '' GROUP BY token
"""

# Rows of points files whose fields are all finite numbers, with the file's
# most common such width (ties to the larger).
CLEAN_POINTS_CTE = f"""
{PARSED_LINES_CTE},
nums AS (
    SELECT line_id, file_id, list_transform(fields, lambda x: {FLOAT_VALUE}) AS v
    FROM parsed
    WHERE kind = 'points'
      AND list_bool_and(list_transform(fields, lambda x: regexp_matches(x, '{FLOAT_RE}')))
),
finite AS (
    SELECT * FROM nums
    WHERE list_bool_and(list_transform(v, lambda x: NOT isnan(x) AND NOT isinf(x)))
),
widths AS (
    SELECT file_id, arg_max(w, (n, w)) AS width
    FROM (SELECT file_id, len(v) AS w, count(*) AS n FROM finite GROUP BY ALL) GROUP BY file_id
),
points AS (
    SELECT f.* FROM finite f JOIN widths w ON f.file_id = w.file_id AND len(f.v) = w.width
)"""

POINTS_FEATURE_STATS_SQL = f"""
WITH {CLEAN_POINTS_CTE},
vals AS (
    SELECT file_id, CAST(generate_subscripts(v, 1) - 1 AS INTEGER) AS position, unnest(v) AS value
    FROM points
)
SELECT file_id, position, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM vals GROUP BY file_id, position
"""

LABEL_FEATURES_SQL = f"""
WITH {PARSED_LINES_CTE},
nums AS (
    SELECT line_id, file_id, list_transform(fields, lambda x: {FLOAT_VALUE}) AS v
    FROM parsed
    WHERE kind = 'labelled' AND len(fields) >= 2
      AND list_bool_and(list_transform(fields, lambda x: regexp_matches(x, '{FLOAT_RE}')))
)
SELECT line_id, file_id, v[1] AS label, v[2:] AS features FROM nums
"""

QUARANTINE_BAD_ROWS_SQL = f"""
WITH {PARSED_LINES_CTE},
numeric_files AS (SELECT * FROM parsed WHERE kind IN ('points', 'labelled')),
widths AS (
    SELECT file_id, arg_max(w, (n, w)) AS width
    FROM (SELECT file_id, len(fields) AS w, count(*) AS n FROM numeric_files WHERE line <> '' GROUP BY ALL)
    GROUP BY file_id
),
classified AS (
    SELECT p.line_id, p.file_id, p.fields,
           CASE WHEN p.line = '' THEN 'blank'
                WHEN len(p.fields) <> w.width THEN 'width'
                WHEN NOT list_bool_and(list_transform(p.fields, lambda x: regexp_matches(x, '{FLOAT_RE}')))
                     THEN 'not_number'
                ELSE 'ok' END AS status
    FROM numeric_files p LEFT JOIN widths w ON p.file_id = w.file_id
)
SELECT line_id, file_id, status,
       CASE WHEN status = 'ok' THEN list_transform(fields, lambda x: {FLOAT_VALUE}) END AS values
FROM classified
"""

PREPARE_FLOAT_ROWS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, file_id, line_no, list_transform(fields, lambda x: {FLOAT_VALUE}) AS values
FROM parsed
WHERE kind = 'points'
  AND list_bool_and(list_transform(fields, lambda x: regexp_matches(x, '{FLOAT_RE}')))
"""

WRITE_DELIMITED_TEXT_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT fields FROM parsed
WHERE kind = 'table'
  AND NOT list_bool_or(list_transform(fields, lambda x: contains(x, chr(9)) OR contains(x, chr(10))
                                                  OR contains(x, chr(13))))
"""

SEPARATOR_AUDIT_SQL = f"""
WITH {PARSED_LINES_CTE},
candidates AS (
    SELECT * FROM (VALUES (0, ','), (1, ';'), (2, '|'), (3, '||'), (4, chr(9)), (5, ' ')) c(idx, sep)
),
shares AS (
    SELECT p.file_id, p.separator, c.idx, c.sep,
           count(*) FILTER (WHERE contains(p.line, c.sep)) / count(*) AS share,
           count(*) AS n_lines,
           count(*) FILTER (WHERE contains(p.line, p.separator)) / count(*) AS declared_share
    FROM parsed p, candidates c WHERE p.line <> '' GROUP BY ALL
)
SELECT file_id, separator, any_value(n_lines) AS n_lines, any_value(declared_share) AS declared_share,
       arg_max(sep, (share, -idx)) AS best_separator, max(share) AS best_share,
       any_value(declared_share) < 0.5 AND max(share) >= 0.5 AND arg_max(sep, (share, -idx)) <> separator
           AS suspect
FROM shares GROUP BY file_id, separator
"""
