"""Reference SQL (DuckDB dialect) for the corpus, metadata and author queries.

Each constant states in plain SQL what the query of the same name in
`quire.plans.corpus` returns, over views named after the corpus tables.  The
patterns spell white space out as `[ \\t\\n\\x0B\\f\\r]`, because DuckDB's `\\s`
lacks the vertical tab.
"""

WS = r"[ \t\n\x0B\f\r]"

LOADED_BOOKS = r"""
SELECT regexp_extract(path, '[^/]*$', 0) AS file_name, text
FROM book_files
WHERE text <> ''
  AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '_')
  AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '.')
"""

BOOK_METADATA = rf"""
WITH loaded AS ({LOADED_BOOKS}),
fields AS (
  SELECT file_name,
    nullif(trim(regexp_extract(text, '(?i)Title:{WS}*([^\r\n]+?)(?:\r?\n|\z)', 1), ' '), '') AS title,
    nullif(trim(regexp_extract(text, '(?i)Release Date:{WS}*([^\r\n]+?)(?:\r?\n|\[|\z)', 1), ' '), '') AS release_date,
    nullif(regexp_extract(text, '(?i)Language:{WS}*([A-Za-z0-9_]+)', 1), '') AS language,
    nullif(regexp_extract(text, '(?i)(?:Character set encoding|Charset|Encoding){WS}*:{WS}*([A-Za-z0-9_-]+)', 1), '') AS encoding
  FROM loaded)
SELECT file_name, title, release_date, language, encoding,
  TRY_CAST(nullif(regexp_extract(release_date, '([0-9]{{4}})', 1), '') AS INTEGER) AS release_year
FROM fields
"""

CORPUS_SIZE = f"SELECT count(*)::BIGINT AS book_count FROM ({LOADED_BOOKS})"

MISSING_METADATA = f"""
WITH m AS ({BOOK_METADATA}),
c AS (SELECT count(*) AS total,
        count(*) FILTER (WHERE title IS NULL) AS title,
        count(*) FILTER (WHERE release_date IS NULL) AS release_date,
        count(*) FILTER (WHERE language IS NULL) AS language,
        count(*) FILTER (WHERE encoding IS NULL) AS encoding FROM m),
u AS (SELECT 'title' AS field, total, title AS missing FROM c
      UNION ALL SELECT 'release_date', total, release_date FROM c
      UNION ALL SELECT 'language', total, language FROM c
      UNION ALL SELECT 'encoding', total, encoding FROM c)
SELECT field, total::BIGINT AS total_books, missing::BIGINT AS missing,
  CASE WHEN total > 0 THEN ((20000 * missing + total) // (2 * total)) / 100.0 END::DOUBLE AS missing_pct
FROM u
"""

BOOKS_PER_YEAR = f"""
SELECT release_year, count(*)::BIGINT AS book_count FROM ({BOOK_METADATA})
WHERE release_year IS NOT NULL GROUP BY release_year ORDER BY release_year
"""

TOP_RELEASE_YEARS = f"""
SELECT * FROM ({BOOKS_PER_YEAR}) ORDER BY book_count DESC, release_year LIMIT 10
"""

LANGUAGE_DISTRIBUTION = f"""
SELECT language, count(*)::BIGINT AS book_count FROM ({BOOK_METADATA})
WHERE language IS NOT NULL GROUP BY language ORDER BY book_count DESC, language
"""

MOST_COMMON_LANGUAGE = f"""
SELECT * FROM ({LANGUAGE_DISTRIBUTION}) ORDER BY book_count DESC, language LIMIT 1
"""

AVG_TITLE_LENGTH = f"""
WITH t AS (SELECT coalesce(sum(length(title)), 0) AS total, count(title) AS n FROM ({BOOK_METADATA}))
SELECT CASE WHEN n > 0 THEN ((200 * total + n) // (2 * n)) / 100.0 END::DOUBLE AS avg_title_length FROM t
"""

BOOKS_PER_LANGUAGE_YEAR = f"""
SELECT language, release_year, count(*)::BIGINT AS book_count FROM ({BOOK_METADATA})
WHERE language IS NOT NULL AND release_year IS NOT NULL GROUP BY language, release_year
"""

ENCODING_DISTRIBUTION = f"""
SELECT encoding, count(*)::BIGINT AS book_count FROM ({BOOK_METADATA})
WHERE encoding IS NOT NULL GROUP BY encoding
"""

# Loaded books with their author fields.
SIGNED_TEXTS = rf"""
WITH loaded AS ({LOADED_BOOKS}),
raw AS (
  SELECT file_name, text,
    nullif(trim(regexp_extract(text, '(?i)Authors?{WS}*:{WS}*([^\r\n]+?)(?:\r?\n|\z)', 1), ' '), '') AS author_raw,
    nullif(trim(regexp_extract(text, '(?i)Release Date{WS}*:{WS}*([^\r\n]+?)(?:\r?\n|\[|\z)', 1), ' '), '') AS lenient_date
  FROM loaded)
SELECT file_name, text, author_raw,
  CASE WHEN regexp_full_match(author_raw, '(?i)(?:anonymous|unknown|various|n/a|none|{WS}*)') THEN NULL
       ELSE author_raw END AS author,
  TRY_CAST(nullif(regexp_extract(lenient_date, '([0-9]{{4}})', 1), '') AS INTEGER) AS release_year
FROM raw
"""

BOOK_AUTHORS = f"SELECT file_name, author_raw, author, release_year FROM ({SIGNED_TEXTS})"

AUTHORED_BOOKS = f"""
SELECT DISTINCT file_name, author, release_year FROM ({BOOK_AUTHORS})
WHERE author IS NOT NULL AND release_year IS NOT NULL
"""

AUTHOR_COVERAGE = f"""
SELECT count(*)::BIGINT AS total_books,
  (SELECT count(*) FROM ({AUTHORED_BOOKS}))::BIGINT AS valid_books,
  count(*) FILTER (WHERE author IS NULL)::BIGINT AS missing_author,
  count(*) FILTER (WHERE release_year IS NULL)::BIGINT AS missing_year,
  count(*) FILTER (WHERE author IS NULL OR release_year IS NULL)::BIGINT AS missing_either
FROM ({BOOK_AUTHORS})
"""

AUTHOR_FIRST_YEAR = f"""
SELECT author, min(release_year)::INTEGER AS first_year FROM ({AUTHORED_BOOKS}) GROUP BY author
"""

BOOKS_PER_AUTHOR = f"""
SELECT author, count(DISTINCT file_name)::BIGINT AS book_count,
  min(release_year)::INTEGER AS first_year, max(release_year)::INTEGER AS last_year
FROM ({AUTHORED_BOOKS}) GROUP BY author
"""
