"""Reference SQL (DuckDB dialect) for the queries of `quire.plans.discovery`."""

from quire.plans.corpus_sql import AUTHOR_FIRST_YEAR, AUTHORED_BOOKS, BOOK_AUTHORS, LOADED_BOOKS, SIGNED_TEXTS, WS
from quire.plans.similarity_sql import BODY, COSINE_SIMILARITY, STOP_LIST, TFIDF

SEARCH_BOOKS = f"""
WITH scores AS (
  SELECT file_name, sum(tfidf) AS score FROM ({TFIDF}) WHERE word IN ('well', 'known', 'clock') GROUP BY file_name)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, file_name)::INTEGER AS rank, file_name, score
FROM scores ORDER BY rank LIMIT 10
"""

QUOTATIONS = f"""
WITH texts AS (
  SELECT file_name, author, release_year, regexp_extract_all(lower({BODY}), '[a-z]+') AS words
  FROM ({SIGNED_TEXTS}) WHERE author IS NOT NULL AND release_year IS NOT NULL),
places AS (SELECT *, unnest(range(1, len(words) - 6)) AS i FROM texts WHERE len(words) >= 8),
passages AS (SELECT file_name, author, release_year, array_to_string(words[i:i+7], ' ') AS passage FROM places)
SELECT passage, count(DISTINCT author)::BIGINT AS authors, count(DISTINCT file_name)::BIGINT AS books,
  min(release_year)::INTEGER AS first_year,
  min({{'y': release_year, 'a': author}}).a AS first_author
FROM passages GROUP BY passage HAVING count(DISTINCT author) > 1
"""

# RE2 can't look around a match, so `and` is marked in two passes: names can be separated by a single space.
NAMED_PERSONS = rf"""
SELECT DISTINCT * FROM (
  SELECT file_name, release_year, author, trim(unnest(string_split(marked, chr(1))), E' \t\n\x0B\f\r') AS name
  FROM (
    SELECT file_name, release_year, author,
      regexp_replace(regexp_replace(author, '(?i)({WS})and({WS})', '\1' || chr(1) || '\2', 'g'),
                     '(?i)({WS})and({WS})', '\1' || chr(1) || '\2', 'g') AS marked
    FROM ({BOOK_AUTHORS}) WHERE author IS NOT NULL))
WHERE NOT regexp_full_match(name, '(?i)(?:anonymous|unknown|various|n/a|none|{WS}*)')
"""

AUTHOR_COLLABORATIONS = f"""
WITH known AS (SELECT DISTINCT file_name, author, name FROM ({NAMED_PERSONS}))
SELECT a.name AS author_a, b.name AS author_b, count(DISTINCT a.file_name)::BIGINT AS books
FROM known a JOIN known b ON a.file_name = b.file_name AND a.author = b.author AND a.name < b.name
GROUP BY a.name, b.name
"""

AUTHOR_SUGGESTIONS = f"""
WITH signed AS (SELECT file_name, min(author) AS author FROM ({BOOK_AUTHORS}) GROUP BY file_name),
c AS ({COSINE_SIMILARITY}),
both_ways AS (
  SELECT book_a AS file_name, book_b AS source_book, cosine_similarity FROM c
  UNION ALL SELECT book_b, book_a, cosine_similarity FROM c)
SELECT file_name, author AS suggested_author, source_book, cosine_similarity FROM (
  SELECT b.*, s.author,
    row_number() OVER (PARTITION BY b.file_name ORDER BY round(cosine_similarity, 9) DESC, source_book) AS r
  FROM both_ways b JOIN signed u ON u.file_name = b.file_name AND u.author IS NULL
  JOIN signed s ON s.file_name = b.source_book AND s.author IS NOT NULL)
WHERE r = 1
"""

LIKELY_INFLUENCES = f"""
WITH years AS ({AUTHOR_FIRST_YEAR}),
written AS (SELECT DISTINCT file_name, author, first_year FROM ({AUTHORED_BOOKS}) JOIN years USING (author)),
c AS ({COSINE_SIMILARITY}),
both_ways AS (
  SELECT book_a AS x, book_b AS y, cosine_similarity FROM c UNION ALL SELECT book_b, book_a, cosine_similarity FROM c),
edges AS (
  SELECT b.author, a.author AS influencer, (b.first_year - a.first_year)::INTEGER AS year_gap, max(cosine_similarity) AS cosine_similarity
  FROM both_ways JOIN written a ON a.file_name = x JOIN written b ON b.file_name = y
  WHERE b.first_year - a.first_year BETWEEN 1 AND 5 GROUP BY ALL)
SELECT author, influencer, year_gap, cosine_similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY author ORDER BY round(cosine_similarity, 9) DESC, influencer) AS r FROM edges)
WHERE r = 1
"""

WORD_TRENDS = rf"""
WITH dated AS (
  SELECT regexp_extract(trim(regexp_extract(text, '(?i)Release Date:{WS}*([^\r\n]+?)(?:\r?\n|\[|\z)', 1), ' '), '([0-9]{{4}})', 1) AS year,
    file_name, regexp_extract_all(lower({BODY}), '[a-z]+') AS words
  FROM ({LOADED_BOOKS})),
terms AS (
  SELECT file_name, year::INTEGER AS release_year, word FROM (SELECT file_name, year, unnest(words) AS word FROM dated WHERE year <> '')
  WHERE length(word) >= 3 AND word NOT IN ({STOP_LIST}))
SELECT word, release_year, count(*)::BIGINT AS word_freq, count(DISTINCT file_name)::BIGINT AS books,
  count(*) / sum(count(*)) OVER (PARTITION BY release_year) AS share
FROM terms GROUP BY word, release_year
"""

_SIGNED_WORDS = f"""
  SELECT file_name, author, unnest(regexp_extract_all(lower(body), '[a-z]+')) AS word
  FROM (SELECT DISTINCT file_name, author, {BODY} AS body FROM ({SIGNED_TEXTS}))
"""

AUTHOR_KEYWORDS = f"""
WITH terms AS (SELECT * FROM ({_SIGNED_WORDS}) WHERE length(word) >= 3 AND word NOT IN ({STOP_LIST})),
used AS (
  SELECT author, word, count(*) AS a, count(DISTINCT file_name) AS books, sum(count(*)) OVER (PARTITION BY author) AS whole
  FROM terms WHERE author IS NOT NULL GROUP BY author, word),
corpus AS (SELECT word, count(*) AS c, sum(count(*)) OVER () AS t FROM terms GROUP BY word),
scored AS (
  SELECT author, word, a::BIGINT AS word_freq, books::BIGINT AS books,
    2 * (a * ln(a / (whole * c / t)) + CASE WHEN c = a THEN 0 ELSE (c - a) * ln((c - a) / ((t - whole) * c / t)) END) AS score
  FROM used JOIN corpus USING (word) WHERE a * t > c * whole)
SELECT * FROM scored WHERE round(score, 9) >= 15.13
"""

AUTHORSHIP_TEST = f"""
WITH words AS ({_SIGNED_WORDS}),
disputed AS (SELECT word, count(*) / sum(count(*)) OVER () AS share FROM words WHERE file_name = '10.txt' GROUP BY word),
texts AS (SELECT author, count(*) AS total FROM words WHERE file_name <> '10.txt' AND author IS NOT NULL GROUP BY author),
counts AS (SELECT author, word, count(*) AS n FROM words WHERE file_name <> '10.txt' AND author IS NOT NULL GROUP BY author, word),
markers AS (SELECT word FROM counts GROUP BY word ORDER BY sum(n) DESC, word LIMIT 150),
shares AS (
  SELECT t.author, m.word, coalesce(c.n, 0) / t.total AS share
  FROM texts t CROSS JOIN markers m LEFT JOIN counts c ON c.author = t.author AND c.word = m.word),
spread AS (SELECT word, stddev_pop(share) AS sd FROM shares GROUP BY word HAVING stddev_pop(share) >= 1e-12),
books AS (SELECT author, count(DISTINCT file_name)::BIGINT AS books FROM ({SIGNED_TEXTS}) WHERE file_name <> '10.txt' GROUP BY author)
SELECT s.author, any_value(books.books) AS books, avg(abs(coalesce(d.share, 0) - s.share) / sd) AS delta
FROM shares s JOIN spread USING (word) JOIN books ON books.author = s.author LEFT JOIN disputed d ON d.word = s.word
WHERE EXISTS (SELECT 1 FROM disputed) GROUP BY s.author
"""
