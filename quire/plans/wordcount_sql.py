"""Reference SQL (DuckDB dialect) for the word-count queries of `quire.plans.wordcount`."""

# Delete all but ASCII letters, digits and white space, split on white space
# other than the vertical tab, and drop empty pieces.
WORD_COUNTS = r"""
WITH kept AS (
  SELECT path, regexp_replace(line, '[^0-9A-Za-z \t\n\x0B\f\r]', '', 'g') AS line FROM text_lines),
pieces AS (SELECT path, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM kept)
SELECT word, count(*)::BIGINT AS count FROM pieces WHERE word <> '' GROUP BY word
"""

WORD_COUNTS_PER_FILE = r"""
WITH kept AS (
  SELECT path, regexp_replace(line, '[^0-9A-Za-z \t\n\x0B\f\r]', '', 'g') AS line FROM text_lines),
pieces AS (SELECT path, unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM kept)
SELECT path, word, count(*)::BIGINT AS count FROM pieces WHERE word <> '' GROUP BY path, word
"""

TOP_WORDS = f"SELECT * FROM ({WORD_COUNTS}) ORDER BY count DESC, word LIMIT 20"

CORPUS_VOCABULARY = f"""
SELECT count(*)::BIGINT AS distinct_words, coalesce(sum(count), 0)::BIGINT AS total_words
FROM ({WORD_COUNTS})
"""

COLLOCATIONS = r"""
WITH kept AS (SELECT regexp_replace(line, '[^0-9A-Za-z \t\n\x0B\f\r]', '', 'g') AS line FROM text_lines),
cut AS (SELECT list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda w: w <> '') AS words FROM kept),
places AS (SELECT words, unnest(range(1, len(words))) AS i FROM cut),
pairs AS (SELECT words[i] AS first_word, words[i + 1] AS second_word, count(*) AS n FROM places GROUP BY ALL),
totals AS (
  SELECT *, sum(n) OVER () AS t, sum(n) OVER (PARTITION BY first_word) AS f, sum(n) OVER (PARTITION BY second_word) AS s
  FROM pairs)
SELECT first_word, second_word, n::BIGINT AS count, n::DOUBLE * t / (f::DOUBLE * s) AS lift
FROM totals WHERE n >= 5 AND n * t > f * s
"""
