"""Reference SQL (DuckDB dialect) for the TF-IDF and similarity queries.

The body cut here uses regular expressions, while the library uses substring
search, so the two state the same rule in independent ways.
"""

from quire.functions.text import STOP_WORDS
from quire.plans.corpus_sql import LOADED_BOOKS

STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)

# The body of the column `text`.
BODY = r"""
  regexp_replace(
    regexp_replace(text, '(?s)^.*?\*\*\* START OF THE OPEN SHELF[^\n]*\n', ''),
    '(?s)\*\*\* END OF THE OPEN SHELF.*$', '')
"""

BOOK_BODIES = f"SELECT file_name, {BODY} AS body FROM ({LOADED_BOOKS})"

BOOK_TERMS = f"""
WITH runs AS (SELECT file_name, unnest(regexp_extract_all(lower(body), '[a-z]+')) AS word FROM ({BOOK_BODIES}))
SELECT file_name, word FROM runs WHERE length(word) >= 3 AND word NOT IN ({STOP_LIST})
"""

TERM_COUNTS = f"""
SELECT file_name, word, count(*)::BIGINT AS word_freq FROM ({BOOK_TERMS}) GROUP BY file_name, word
"""

BOOK_LENGTHS = f"""
SELECT file_name, count(*)::BIGINT AS total_words FROM ({BOOK_TERMS}) GROUP BY file_name
"""

DOC_FREQUENCY = f"""
SELECT word, count(DISTINCT file_name)::BIGINT AS doc_freq FROM ({BOOK_TERMS}) GROUP BY word
"""

IDF = f"""
SELECT word, ln(((SELECT count(*) FROM ({LOADED_BOOKS})) + 1.0) / (doc_freq + 1.0)) + 1.0 AS idf
FROM ({DOC_FREQUENCY})
"""

TERM_FREQUENCY = f"""
SELECT c.file_name, c.word, c.word_freq / l.total_words AS tf
FROM ({TERM_COUNTS}) c JOIN ({BOOK_LENGTHS}) l USING (file_name)
"""

TFIDF = f"""
SELECT t.file_name, t.word, t.tf * i.idf AS tfidf FROM ({TERM_FREQUENCY}) t JOIN ({IDF}) i USING (word)
"""

TOP_TF = f"SELECT * FROM ({TERM_FREQUENCY}) ORDER BY tf DESC, file_name, word LIMIT 10"
TOP_IDF = f"SELECT * FROM ({IDF}) ORDER BY idf DESC, word LIMIT 10"
TOP_TFIDF = f"SELECT * FROM ({TFIDF}) ORDER BY tfidf DESC, file_name, word LIMIT 20"

TOP_TERMS = f"""
SELECT file_name, word, tfidf FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY tfidf DESC, word) AS r FROM ({TFIDF}))
WHERE r <= 200
"""

VECTOR_NORMS = f"""
SELECT file_name, sqrt(sum(tfidf * tfidf)) AS norm FROM ({TOP_TERMS}) GROUP BY file_name
"""

PAIR_DOT_PRODUCTS = f"""
WITH k AS ({TOP_TERMS})
SELECT a.file_name AS book_a, b.file_name AS book_b, sum(a.tfidf * b.tfidf) AS dot_product
FROM k a JOIN k b ON a.word = b.word AND a.file_name < b.file_name
GROUP BY a.file_name, b.file_name
"""

COSINE_SIMILARITY = f"""
WITH p AS ({PAIR_DOT_PRODUCTS}), n AS ({VECTOR_NORMS})
SELECT p.book_a, p.book_b, p.dot_product / (na.norm * nb.norm) AS cosine_similarity
FROM p JOIN n na ON na.file_name = p.book_a JOIN n nb ON nb.file_name = p.book_b
"""

TOP_SIMILAR_PAIRS = f"""
SELECT * FROM ({COSINE_SIMILARITY}) ORDER BY round(cosine_similarity, 9) DESC, book_a, book_b LIMIT 20
"""

NEAR_DUPLICATE_BOOKS = f"""
SELECT * FROM ({COSINE_SIMILARITY}) WHERE round(cosine_similarity, 9) >= 0.95
"""

_BOTH_DIRECTIONS = f"""
WITH c AS ({COSINE_SIMILARITY})
SELECT book_a AS file_name, book_b AS other_book, cosine_similarity FROM c
UNION ALL SELECT book_b, book_a, cosine_similarity FROM c
"""

SIMILAR_BOOKS = f"""
SELECT other_book, cosine_similarity FROM ({_BOTH_DIRECTIONS}) WHERE file_name = '10.txt'
ORDER BY round(cosine_similarity, 9) DESC, other_book LIMIT 5
"""

ALL_NEAREST_BOOKS = f"""
SELECT file_name, rank::INTEGER AS rank, other_book, cosine_similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name
                               ORDER BY round(cosine_similarity, 9) DESC, other_book) AS rank
  FROM ({_BOTH_DIRECTIONS}))
WHERE rank <= 5
"""

SIMILARITY_REQUEST_ANSWERS = f"""
WITH req AS (
  SELECT request_id, any_value(trim(book_name, ' ')) AS book, any_value(coalesce(top_n, 5)) AS n,
         bool_or(book_name IS NULL OR trim(book_name, ' ') = '' OR coalesce(top_n, 5) <= 0) AS bad
  FROM similarity_requests GROUP BY request_id),
ranked AS (
  SELECT file_name, other_book, cosine_similarity,
         row_number() OVER (PARTITION BY file_name
                            ORDER BY round(cosine_similarity, 9) DESC, other_book) AS rank
  FROM ({_BOTH_DIRECTIONS}))
SELECT r.request_id, k.rank::INTEGER AS rank, k.other_book, k.cosine_similarity
FROM req r JOIN ranked k ON k.file_name = r.book AND k.rank <= r.n
WHERE NOT r.bad
"""

BOOK_VECTORS_FLAT = f"""
SELECT file_name, word, tfidf FROM ({TOP_TERMS})
"""
