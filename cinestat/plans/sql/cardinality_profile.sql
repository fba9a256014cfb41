WITH c AS (
  SELECT row_id, title, year, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         runtime, genre, contains_genre, country, language, company, person, role
  FROM credits
), d AS (
  SELECT min(row_id) AS row_id, title, year, rating, runtime, genre, contains_genre,
         country, language, company, person, role
  FROM c
  GROUP BY title, year, rating, runtime, genre, contains_genre, country, language,
           company, person, role
)
SELECT 'title' AS "column", CAST(count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM d
UNION ALL
SELECT 'year' AS "column", CAST(count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM d
UNION ALL
SELECT 'rating' AS "column", CAST(count(DISTINCT rating) + max(CASE WHEN rating IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM d
UNION ALL
SELECT 'runtime' AS "column", CAST(count(DISTINCT runtime) + max(CASE WHEN runtime IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM d
UNION ALL
SELECT 'genre' AS "column", CAST(count(DISTINCT genre) + max(CASE WHEN genre IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM d
UNION ALL
SELECT 'contains_genre' AS "column", CAST(count(DISTINCT contains_genre) + max(CASE WHEN contains_genre IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM d
UNION ALL
SELECT 'country' AS "column", CAST(count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM d
UNION ALL
SELECT 'language' AS "column", CAST(count(DISTINCT language) + max(CASE WHEN language IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM d
UNION ALL
SELECT 'company' AS "column", CAST(count(DISTINCT company) + max(CASE WHEN company IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM d
UNION ALL
SELECT 'person' AS "column", CAST(count(DISTINCT person) + max(CASE WHEN person IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM d
UNION ALL
SELECT 'role' AS "column", CAST(count(DISTINCT role) + max(CASE WHEN role IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_values FROM d
