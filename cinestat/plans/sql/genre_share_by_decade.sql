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
), t AS (
  SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY title ORDER BY row_id) = 1
), g AS (
  SELECT (CASE WHEN year IS NULL THEN 'NA' ELSE CAST(CAST(floor(year / 10) * 10 AS BIGINT) AS VARCHAR) END || 's') AS decade, genre, count(*) AS titles FROM t WHERE genre IS NOT NULL GROUP BY 1, 2
)
SELECT decade, genre, titles, titles / sum(titles) OVER (PARTITION BY decade) AS share FROM g
