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
), k AS (SELECT rating, runtime, year FROM t WHERE rating IS NOT NULL AND runtime IS NOT NULL AND year IS NOT NULL)
SELECT 'rating' AS col_a, 'rating' AS col_b, CAST(CASE WHEN stddev_samp(rating) > 0 THEN 1.0 END AS DOUBLE) AS r FROM k
UNION ALL
SELECT 'rating' AS col_a, 'runtime' AS col_b, CAST(CASE WHEN stddev_samp(rating) > 0 AND stddev_samp(runtime) > 0 THEN greatest(-1.0, least(1.0, covar_samp(rating, runtime) / (stddev_samp(rating) * stddev_samp(runtime)))) END AS DOUBLE) AS r FROM k
UNION ALL
SELECT 'rating' AS col_a, 'year' AS col_b, CAST(CASE WHEN stddev_samp(rating) > 0 AND stddev_samp(year) > 0 THEN greatest(-1.0, least(1.0, covar_samp(rating, year) / (stddev_samp(rating) * stddev_samp(year)))) END AS DOUBLE) AS r FROM k
UNION ALL
SELECT 'runtime' AS col_a, 'rating' AS col_b, CAST(CASE WHEN stddev_samp(runtime) > 0 AND stddev_samp(rating) > 0 THEN greatest(-1.0, least(1.0, covar_samp(runtime, rating) / (stddev_samp(runtime) * stddev_samp(rating)))) END AS DOUBLE) AS r FROM k
UNION ALL
SELECT 'runtime' AS col_a, 'runtime' AS col_b, CAST(CASE WHEN stddev_samp(runtime) > 0 THEN 1.0 END AS DOUBLE) AS r FROM k
UNION ALL
SELECT 'runtime' AS col_a, 'year' AS col_b, CAST(CASE WHEN stddev_samp(runtime) > 0 AND stddev_samp(year) > 0 THEN greatest(-1.0, least(1.0, covar_samp(runtime, year) / (stddev_samp(runtime) * stddev_samp(year)))) END AS DOUBLE) AS r FROM k
UNION ALL
SELECT 'year' AS col_a, 'rating' AS col_b, CAST(CASE WHEN stddev_samp(year) > 0 AND stddev_samp(rating) > 0 THEN greatest(-1.0, least(1.0, covar_samp(year, rating) / (stddev_samp(year) * stddev_samp(rating)))) END AS DOUBLE) AS r FROM k
UNION ALL
SELECT 'year' AS col_a, 'runtime' AS col_b, CAST(CASE WHEN stddev_samp(year) > 0 AND stddev_samp(runtime) > 0 THEN greatest(-1.0, least(1.0, covar_samp(year, runtime) / (stddev_samp(year) * stddev_samp(runtime)))) END AS DOUBLE) AS r FROM k
UNION ALL
SELECT 'year' AS col_a, 'year' AS col_b, CAST(CASE WHEN stddev_samp(year) > 0 THEN 1.0 END AS DOUBLE) AS r FROM k
