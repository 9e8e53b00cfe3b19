"""Reference SQL (DuckDB dialect) for the book catalogue."""

from quire.plans.corpus_sql import BOOK_METADATA, SIGNED_TEXTS
from quire.plans.folder_sql import CURRENT_BOOKS
from quire.plans.network_sql import AUTHOR_DEGREES
from quire.plans.similarity_sql import ALL_NEAREST_BOOKS, BOOK_LENGTHS

# The current books stand in for all book files.  Where a path needs its own header fields, its slashes are hidden, so that it counts as a name.
BOOK_CATALOGUE = f"""
WITH current_files AS MATERIALIZED ({CURRENT_BOOKS}),
by_path AS (
  WITH book_files AS (SELECT replace(path, '/', chr(1)) AS path, text FROM current_files
                      WHERE NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.'))
  SELECT replace(m.file_name, chr(1), '/') AS path, m.title, m.language, m.release_year, a.author
  FROM ({BOOK_METADATA}) m JOIN (SELECT file_name, author FROM ({SIGNED_TEXTS})) a USING (file_name)),
by_name AS (
  WITH book_files AS (SELECT path, text FROM current_files)
  SELECT n.file_name, n.total_words, b.other_book, b.cosine_similarity
  FROM ({BOOK_LENGTHS}) n LEFT JOIN (SELECT * FROM ({ALL_NEAREST_BOOKS}) WHERE rank = 1) b USING (file_name)),
degrees AS (WITH book_files AS (SELECT path, text FROM current_files) SELECT * FROM ({AUTHOR_DEGREES}))
SELECT p.path, regexp_extract(p.path, '[^/]*$', 0) AS file_name, title, language, release_year, p.author,
  coalesce(total_words, 0)::BIGINT AS total_words, other_book AS nearest_book, cosine_similarity, out_degree, in_degree
FROM by_path p LEFT JOIN by_name n ON n.file_name = regexp_extract(p.path, '[^/]*$', 0)
LEFT JOIN degrees d ON d.author = p.author
"""
