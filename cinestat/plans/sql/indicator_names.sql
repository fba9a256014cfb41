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
), lv AS (
  SELECT "column", value AS level, position FROM sv
  UNION ALL SELECT 'country', 'Other', CAST((SELECT count(*) FROM sv WHERE "column" = 'country') + 1 AS INTEGER)
  UNION ALL SELECT 'director_name', 'Other', CAST((SELECT count(*) FROM sv WHERE "column" = 'director_name') + 1 AS INTEGER)
  UNION ALL SELECT 'genre', genre, CAST(row_number() OVER (ORDER BY min(row_id)) AS INTEGER) FROM lumped GROUP BY genre
)
SELECT "column", level, position,
  CASE "column" WHEN 'country' THEN translate('country' || level, ' ', '.')
                WHEN 'genre' THEN translate('genre' || level, '-', '.')
                ELSE translate('director_name' || level, ' -''', '...') END AS label
FROM lv
