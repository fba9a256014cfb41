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
  SELECT * FROM d WHERE role = 'director' AND rating IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title, person ORDER BY row_id) = 1
)
SELECT person AS name, CAST(sum(CAST(round(rating * 10) AS BIGINT)) AS DOUBLE) / (10.0 * count(rating)) AS avg_score, count(*) AS films
FROM f GROUP BY person HAVING count(*) > 20
ORDER BY avg_score DESC, name ASC NULLS LAST LIMIT 5
