-- Counts by true and stand-in predicted category, every pair of seen classes, zeros included.
WITH d AS (
  SELECT DISTINCT row_index, piezo_groundwater_level_category AS t,
    month(CASE WHEN regexp_full_match(piezo_measurement_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
               THEN CAST(try_strptime(piezo_measurement_date, '%Y-%m-%d') AS DATE) END) AS m
  FROM well_readings WHERE piezo_groundwater_level_category IS NOT NULL
),
p AS (
  SELECT t, CASE WHEN m BETWEEN 1 AND 3 THEN 'High' WHEN m IN (4, 5) THEN 'Average' WHEN m IN (6, 7) THEN 'Low'
                 WHEN m BETWEEN 8 AND 10 THEN 'Very Low' ELSE 'Average' END AS p
  FROM d
),
k AS (SELECT t AS c FROM p UNION SELECT p FROM p),
c AS (SELECT t, p, count(*) AS n FROM p GROUP BY t, p)
SELECT a.c AS true_category, b.c AS predicted_category, coalesce(c.n, 0)::BIGINT AS n_rows
FROM k a JOIN k b ON true LEFT JOIN c ON c.t = a.c AND c.p = b.c
