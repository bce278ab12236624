-- Share of each category among all distinct readings, unlabelled ones included.
WITH d AS (SELECT DISTINCT row_index, piezo_groundwater_level_category AS c FROM well_readings)
SELECT c AS category, count(*)::BIGINT AS n_rows, count(*) / (SELECT count(*) FROM d) AS share
FROM d WHERE c IS NOT NULL GROUP BY c
