"""Reference SQL (DuckDB dialect) for the author register of `quire.plans.register`."""

from quire.plans.corpus_sql import WS
from quire.plans.discovery_sql import NAMED_PERSONS

AUTHOR_REGISTER = rf"""
WITH named AS (SELECT *, lower(regexp_replace(name, '{WS}+', ' ', 'g')) AS person FROM ({NAMED_PERSONS})),
used AS (SELECT person, name, count(DISTINCT file_name) AS n FROM named GROUP BY person, name),
best AS (SELECT person, name FROM used QUALIFY row_number() OVER (PARTITION BY person ORDER BY n DESC, name) = 1),
persons AS (
  SELECT person, count(DISTINCT name)::BIGINT AS spellings, count(DISTINCT file_name)::BIGINT AS books, min(release_year) AS first_year
  FROM named GROUP BY person)
SELECT best.name, p.spellings, p.books, p.first_year,
  (SELECT count(DISTINCT b.person) FROM named a JOIN named b ON a.author = b.author AND a.person <> b.person WHERE a.person = p.person)::BIGINT AS coauthors,
  CASE WHEN p.first_year IS NOT NULL THEN (SELECT count(*) FROM persons o WHERE o.first_year - p.first_year BETWEEN 1 AND 5) END::BIGINT AS out_degree,
  CASE WHEN p.first_year IS NOT NULL THEN (SELECT count(*) FROM persons o WHERE p.first_year - o.first_year BETWEEN 1 AND 5) END::BIGINT AS in_degree
FROM persons p JOIN best USING (person)
"""
