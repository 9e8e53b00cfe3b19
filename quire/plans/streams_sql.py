"""Reference SQL (DuckDB dialect) for the final tables of the streaming queries.

A stream that has processed every row must hold exactly what these batch
statements compute over the whole table.
"""

from quire.plans.corpus_sql import WS

DAILY_ARRIVALS = """
SELECT CAST(modified_at AS DATE) AS day, count(*)::BIGINT AS files, sum(file_size)::BIGINT AS bytes
FROM book_files GROUP BY 1
"""

INCREMENTAL_METADATA_INGEST = rf"""
WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS r FROM book_files)
  WHERE r = 1),
loaded AS (
  SELECT path, modified_at, regexp_extract(path, '[^/]*$', 0) AS file_name, text FROM newest
  WHERE text <> '' AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '_')
    AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '.')),
fields AS (
  SELECT path, modified_at, file_name,
    nullif(trim(regexp_extract(text, '(?i)Title:{WS}*([^\r\n]+?)(?:\r?\n|\z)', 1), ' '), '') AS title,
    nullif(trim(regexp_extract(text, '(?i)Release Date:{WS}*([^\r\n]+?)(?:\r?\n|\[|\z)', 1), ' '), '') AS release_date,
    nullif(regexp_extract(text, '(?i)Language:{WS}*([A-Za-z0-9_]+)', 1), '') AS language,
    nullif(regexp_extract(text, '(?i)(?:Character set encoding|Charset|Encoding){WS}*:{WS}*([A-Za-z0-9_-]+)', 1), '') AS encoding
  FROM loaded)
SELECT *, TRY_CAST(nullif(regexp_extract(release_date, '([0-9]{{4}})', 1), '') AS INTEGER) AS release_year
FROM fields
"""
