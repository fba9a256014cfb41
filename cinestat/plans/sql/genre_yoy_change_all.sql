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
), f AS (
  SELECT * FROM d WHERE genre IS NOT NULL AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY row_id) = 1
), m AS (
  SELECT genre, year, CASE WHEN count(rating) = 0 THEN NULL ELSE CAST(sum(CAST(round(rating * 10) AS BIGINT)) AS DOUBLE) / (10.0 * count(rating)) END AS mean_score FROM f GROUP BY genre, year
), p AS (
  SELECT *, lag(mean_score) OVER (PARTITION BY genre ORDER BY year) AS score_last_year FROM m
), c2 AS (
  SELECT *, CASE WHEN score_last_year = 0 THEN NULL
                 ELSE (mean_score - score_last_year) / score_last_year * 100 END AS percent_change
  FROM p
)
SELECT genre, year, mean_score, score_last_year, percent_change, percent_change > 0 AS is_growth
FROM c2 WHERE percent_change IS NOT NULL
