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
), v AS (
  SELECT 'genre' AS "column", genre AS value FROM d
  UNION ALL SELECT 'company', company FROM d
  UNION ALL SELECT 'country', country FROM d
), cnt AS (
  SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2
), voc AS (
  SELECT "column", CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) AS INTEGER) AS position, value, n
  FROM cnt QUALIFY position <= 10
), m AS (
  SELECT row_id, title, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, country, genre,
         language, person, company, role, year
  FROM model_extract
), mc AS (
  SELECT * FROM m WHERE rating IS NOT NULL AND country IS NOT NULL AND genre IS NOT NULL
    AND language IS NOT NULL AND person IS NOT NULL AND company IS NOT NULL AND role IS NOT NULL
    AND year IS NOT NULL
), rows AS (
  SELECT row_id, title, rating,
    CASE WHEN country IN (SELECT value FROM voc WHERE "column" = 'country') THEN country ELSE 'Other' END AS country,
    CASE WHEN genre IN (SELECT value FROM voc WHERE "column" = 'genre') THEN genre ELSE 'Other' END AS genre,
    CASE WHEN company IN (SELECT value FROM voc WHERE "column" = 'company') THEN company ELSE 'Other' END AS company,
    year
  FROM mc
), b AS (
  SELECT min(country) AS bc, min(genre) AS bg, min(company) AS bm FROM rows
)
SELECT row_id, 'year' AS predictor, CAST(year AS DOUBLE) AS value FROM rows
UNION ALL SELECT row_id, 'country=' || country, 1.0 FROM rows, b WHERE country <> bc
UNION ALL SELECT row_id, 'genre=' || genre, 1.0 FROM rows, b WHERE genre <> bg
UNION ALL SELECT row_id, 'company=' || company, 1.0 FROM rows, b WHERE company <> bm
