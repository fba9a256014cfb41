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
), raw AS (
  SELECT row_id, country, genre, person AS director_name, rating, year FROM d
  WHERE year >= 1970 AND role = 'director' AND country IS NOT NULL AND genre IS NOT NULL
    AND person IS NOT NULL AND rating IS NOT NULL
), sv AS (
  SELECT 'country' AS "column", value, n,
         CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS position
  FROM (SELECT country AS value, count(*) AS n FROM raw GROUP BY 1) QUALIFY position <= 10
  UNION ALL
  SELECT 'director_name', value, n,
         CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS position
  FROM (SELECT director_name AS value, count(*) AS n FROM raw GROUP BY 1) QUALIFY position <= 30
), lumped AS (
  SELECT row_id,
    CASE WHEN country IN (SELECT value FROM sv WHERE "column" = 'country') THEN country ELSE 'Other' END AS country,
    genre,
    CASE WHEN director_name IN (SELECT value FROM sv WHERE "column" = 'director_name') THEN director_name ELSE 'Other' END AS director_name,
    rating, year
  FROM raw
), long AS (
  SELECT row_id, 'country' AS "column", country AS level FROM lumped
  UNION ALL SELECT row_id, 'genre', genre FROM lumped
  UNION ALL SELECT row_id, 'director_name', director_name FROM lumped
), lv AS (
  SELECT "column", level, row_number() OVER (PARTITION BY "column" ORDER BY level) AS pos
  FROM (SELECT DISTINCT "column", level FROM long)
), sizes AS (
  SELECT "column", count(*) AS n FROM lv GROUP BY 1
), off AS (
  SELECT 'country' AS "column", 0 AS o
  UNION ALL SELECT 'genre', (SELECT n FROM sizes WHERE "column" = 'country')
  UNION ALL SELECT 'director_name', (SELECT n FROM sizes WHERE "column" = 'country') + (SELECT n FROM sizes WHERE "column" = 'genre')
)
SELECT long.row_id, long."column", long.level, CAST(lv.pos + off.o AS INTEGER) AS "index"
FROM long JOIN lv USING ("column", level) JOIN off USING ("column")
