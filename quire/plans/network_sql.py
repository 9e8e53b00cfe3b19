"""Reference SQL (DuckDB dialect) for the author network queries.

These materialise the edge list with a plain band join, the direct statement
of the rule; the library derives counts and degrees from a year histogram.
"""

from quire.plans.corpus_sql import AUTHOR_FIRST_YEAR

INFLUENCE_EDGES = f"""
WITH a AS ({AUTHOR_FIRST_YEAR})
SELECT x.author AS influencer, y.author AS influenced, x.first_year AS influencer_year,
  y.first_year AS influenced_year, (y.first_year - x.first_year)::INTEGER AS year_gap
FROM a x JOIN a y ON y.first_year - x.first_year BETWEEN 1 AND 5
"""

AUTHOR_DEGREES = f"""
WITH a AS ({AUTHOR_FIRST_YEAR}), e AS ({INFLUENCE_EDGES}),
o AS (SELECT influencer AS author, count(*) AS d FROM e GROUP BY 1),
i AS (SELECT influenced AS author, count(*) AS d FROM e GROUP BY 1)
SELECT a.author, coalesce(o.d, 0)::BIGINT AS out_degree, coalesce(i.d, 0)::BIGINT AS in_degree,
  (coalesce(o.d, 0) + coalesce(i.d, 0))::BIGINT AS total_degree
FROM a LEFT JOIN o USING (author) LEFT JOIN i USING (author)
ORDER BY total_degree DESC, author
"""

EDGE_COUNT = f"SELECT count(*)::BIGINT AS edge_count FROM ({INFLUENCE_EDGES})"

OUT_DEGREE = f"""
SELECT influencer AS author, count(*)::BIGINT AS out_degree FROM ({INFLUENCE_EDGES}) GROUP BY 1
"""

IN_DEGREE = f"""
SELECT influenced AS author, count(*)::BIGINT AS in_degree FROM ({INFLUENCE_EDGES}) GROUP BY 1
"""

DEGREE_SUMMARY = f"""
SELECT avg(in_degree)::DOUBLE AS avg_in_degree, avg(out_degree)::DOUBLE AS avg_out_degree,
  max(in_degree)::BIGINT AS max_in_degree, max(out_degree)::BIGINT AS max_out_degree
FROM ({AUTHOR_DEGREES})
"""

INFLUENCE_SWEEP = f"""
WITH a AS ({AUTHOR_FIRST_YEAR}),
w AS (SELECT * FROM (VALUES (1), (2), (5), (10), (20)) t(years)),
n AS (SELECT count(*) AS authors FROM a),
c AS (SELECT w.years, (SELECT count(*) FROM a x JOIN a y
                        ON y.first_year - x.first_year BETWEEN 1 AND w.years) AS edges FROM w)
SELECT c.years::INTEGER AS years, c.edges::BIGINT AS edge_count,
  CASE WHEN n.authors > 0 THEN ((200 * c.edges + n.authors) // (2 * n.authors)) / 100.0 ELSE 0 END::DOUBLE
    AS avg_in_degree,
  CASE WHEN n.authors > 0 THEN ((200 * c.edges + n.authors) // (2 * n.authors)) / 100.0 ELSE 0 END::DOUBLE
    AS avg_out_degree,
  c.years = 5 AS is_selected
FROM c, n ORDER BY years
"""

EARLIEST_EDGES = f"""
SELECT * FROM ({INFLUENCE_EDGES}) ORDER BY influencer_year, influencer, influenced LIMIT 15
"""

TOP_TOTAL_DEGREE = f"SELECT * FROM ({AUTHOR_DEGREES}) ORDER BY total_degree DESC, author LIMIT 20"

TOP_IN_DEGREE = f"""
SELECT author, in_degree, out_degree FROM ({AUTHOR_DEGREES}) ORDER BY in_degree DESC, author LIMIT 5
"""

TOP_OUT_DEGREE = f"""
SELECT author, out_degree, in_degree FROM ({AUTHOR_DEGREES}) ORDER BY out_degree DESC, author LIMIT 5
"""
