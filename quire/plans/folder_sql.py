"""Reference SQL (DuckDB dialect) for the book-folder queries of `quire.plans.folder`."""

from quire.plans.corpus_sql import WS

VALIDATE_BOOK_FILES = rf"""
WITH v AS (
  SELECT path, modified_at, any_value(text) AS text, any_value(file_size) AS file_size, count(*) AS n
  FROM book_files GROUP BY path, modified_at),
names AS (SELECT regexp_extract(path, '[^/]*$', 0) AS name, count(DISTINCT path) AS paths
          FROM book_files GROUP BY 1),
c AS (
  SELECT v.*, regexp_extract(path, '[^/]*$', 0) AS name,
    nullif(trim(regexp_extract(text, '(?i)Title:{WS}*([^\r\n]+?)(?:\r?\n|\z)', 1), ' '), '') AS title,
    nullif(trim(regexp_extract(text, '(?i)Authors?{WS}*:{WS}*([^\r\n]+?)(?:\r?\n|\z)', 1), ' '), '') AS author_raw
  FROM v),
f AS (
  SELECT c.*, names.paths,
    CASE WHEN regexp_full_match(author_raw, '(?i)(?:anonymous|unknown|various|n/a|none|{WS}*)') THEN NULL
         ELSE author_raw END AS author
  FROM c JOIN names USING (name))
SELECT path, modified_at, issue, n::BIGINT AS count FROM (
  SELECT *, 'empty' AS issue FROM f WHERE text = ''
  UNION ALL SELECT *, 'hidden_name' FROM f WHERE starts_with(name, '_') OR starts_with(name, '.')
  UNION ALL SELECT *, 'size_mismatch' FROM f WHERE file_size <> octet_length(encode(text))
  UNION ALL SELECT *, 'repeated_row' FROM f WHERE n > 1
  UNION ALL SELECT *, 'name_collision' FROM f WHERE paths > 1
  UNION ALL SELECT *, 'no_start_marker' FROM f WHERE strpos(text, '*** START OF THE OPEN SHELF') = 0
  UNION ALL SELECT *, 'no_end_marker' FROM f WHERE strpos(text, '*** END OF THE OPEN SHELF') = 0
  UNION ALL SELECT *, 'bad_characters' FROM f WHERE strpos(text, chr(65533)) > 0
  UNION ALL SELECT *, 'no_title' FROM f WHERE title IS NULL
  UNION ALL SELECT *, 'no_author' FROM f WHERE author IS NULL)
"""

CURRENT_BOOKS = """
WITH latest AS (
  SELECT path, text, file_size, modified_at FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS r FROM book_files)
  WHERE r = 1),
gone AS (
  SELECT path, max(event_time) AS deleted_at FROM file_events
  WHERE lower(trim(action)) = 'deleted' AND event_time IS NOT NULL GROUP BY path)
SELECT l.path, regexp_extract(l.path, '[^/]*$', 0) AS file_name, l.text, l.file_size, l.modified_at
FROM latest l LEFT JOIN gone g ON g.path = l.path
WHERE g.deleted_at IS NULL OR g.deleted_at <= l.modified_at
"""

BOOK_HISTORY = rf"""
WITH versions AS (
  SELECT path, modified_at, any_value(text) AS text, any_value(file_size) AS file_size
  FROM book_files GROUP BY path, modified_at),
moments AS (
  SELECT path, modified_at AS moment FROM versions
  UNION ALL SELECT path, event_time FROM file_events WHERE lower(trim(action)) = 'deleted'),
fields AS (
  SELECT *,
    nullif(trim(regexp_extract(text, '(?i)Title:{WS}*([^\r\n]+?)(?:\r?\n|\z)', 1), ' '), '') AS title,
    nullif(trim(regexp_extract(text, '(?i)Authors?{WS}*:{WS}*([^\r\n]+?)(?:\r?\n|\z)', 1), ' '), '') AS author_raw,
    nullif(regexp_extract(text, '(?i)Language:{WS}*([A-Za-z0-9_]+)', 1), '') AS language,
    trim(regexp_extract(text, '(?i)Release Date:{WS}*([^\r\n]+?)(?:\r?\n|\[|\z)', 1), ' ') AS release_date
  FROM versions)
SELECT path, modified_at AS valid_from,
  (SELECT min(moment) FROM moments m WHERE m.path = f.path AND m.moment > f.modified_at) AS valid_to, file_size, title,
  CASE WHEN regexp_full_match(author_raw, '(?i)(?:anonymous|unknown|various|n/a|none|{WS}*)') THEN NULL ELSE author_raw END AS author,
  language, TRY_CAST(nullif(regexp_extract(release_date, '([0-9]{{4}})', 1), '') AS INTEGER) AS release_year
FROM fields f
"""

SHELF_SIZES = f"""
SELECT CASE WHEN contains(path, '/') THEN regexp_replace(path, '/[^/]*$', '') ELSE '' END AS shelf,
  count(*)::BIGINT AS books, sum(file_size)::BIGINT AS bytes
FROM ({CURRENT_BOOKS}) WHERE text <> '' AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') GROUP BY shelf
"""

REVISION_CHANGES = r"""
WITH versions AS (
  SELECT *, lag(modified_at) OVER (PARTITION BY path ORDER BY modified_at) AS previous_at
  FROM (SELECT path, modified_at, any_value(text) AS text FROM book_files GROUP BY path, modified_at)),
cut AS (SELECT path, modified_at, string_split(text, chr(10)) AS lines FROM versions),
lines AS (
  SELECT path, modified_at, regexp_replace(line, '\r\z', '') AS line, count(*) AS n
  FROM (SELECT path, modified_at, unnest(CASE WHEN lines[-1] = '' THEN lines[:-2] ELSE lines END) AS line FROM cut) GROUP BY ALL),
now AS (SELECT v.path, v.modified_at, v.previous_at, line, n FROM versions v JOIN lines USING (path, modified_at) WHERE previous_at IS NOT NULL),
before AS (SELECT v.path, v.modified_at, v.previous_at, line, n FROM versions v JOIN lines l ON l.path = v.path AND l.modified_at = v.previous_at)
SELECT path, modified_at, previous_at, line, (coalesce(now.n, 0) - coalesce(before.n, 0))::BIGINT AS change
FROM now FULL JOIN before USING (path, modified_at, previous_at, line)
WHERE coalesce(now.n, 0) <> coalesce(before.n, 0)
"""

FOLDER_GROWTH = f"""
WITH h AS (SELECT path, valid_from, valid_to, file_size FROM ({BOOK_HISTORY})),
marked AS (
  SELECT *, date_trunc('month', valid_from)::DATE AS start_month, date_trunc('month', valid_to)::DATE AS end_month,
    EXISTS (SELECT 1 FROM h o WHERE o.path = h.path AND o.valid_to = h.valid_from) AS follows,
    EXISTS (SELECT 1 FROM h o WHERE o.path = h.path AND o.valid_from = h.valid_to) AS followed FROM h),
months AS (
  SELECT unnest(generate_series(min(start_month)::TIMESTAMP, greatest(max(start_month), max(end_month))::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
  FROM marked)
SELECT month,
  count(*) FILTER (WHERE start_month = month AND NOT follows)::BIGINT AS added,
  count(*) FILTER (WHERE start_month = month AND follows)::BIGINT AS revised,
  count(*) FILTER (WHERE end_month = month AND NOT followed)::BIGINT AS removed,
  count(*) FILTER (WHERE start_month <= month AND (end_month IS NULL OR end_month > month))::BIGINT AS files,
  coalesce(sum(file_size) FILTER (WHERE start_month <= month AND (end_month IS NULL OR end_month > month)), 0)::BIGINT AS bytes
FROM months CROSS JOIN marked GROUP BY month
"""

FOLDER_SYNC = """
WITH held AS (
  SELECT path, modified_at AS held_at, octet_length(encode(text)) < file_size AS cut_short
  FROM book_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) = 1),
notices AS (
  SELECT path, event_time AS noticed_at, lower(trim(action)) = 'deleted' AS deleted FROM file_events
  WHERE lower(trim(action)) IN ('created', 'modified', 'deleted') AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY event_time DESC, event_id DESC) = 1)
SELECT * FROM (
  SELECT path,
    CASE WHEN held_at IS NOT NULL AND deleted AND noticed_at > held_at THEN 'remove'
         WHEN held_at IS NULL AND NOT deleted THEN 'fetch'
         WHEN (NOT deleted AND noticed_at > held_at) OR cut_short THEN 'refetch' END AS action,
    held_at, noticed_at
  FROM held FULL JOIN notices USING (path))
WHERE action IS NOT NULL
"""
