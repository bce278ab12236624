-- Commune indicators, the text ones read as plain decimal numbers, anything else NULL.
WITH d AS (SELECT DISTINCT row_index, insee_pct_agri, insee_pop_commune, insee_med_living_level, insee_pct_ind, insee_pct_const FROM well_readings)
SELECT row_index,
  CASE WHEN regexp_full_match(insee_pct_agri, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(insee_pct_agri) AS DOUBLE) END AS insee_pct_agri,
  CASE WHEN isnan(insee_pop_commune) THEN NULL ELSE insee_pop_commune END AS insee_pop_commune,
  CASE WHEN regexp_full_match(insee_med_living_level, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(insee_med_living_level) AS DOUBLE) END AS insee_med_living_level,
  CASE WHEN regexp_full_match(insee_pct_ind, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(insee_pct_ind) AS DOUBLE) END AS insee_pct_ind,
  CASE WHEN regexp_full_match(insee_pct_const, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(insee_pct_const) AS DOUBLE) END AS insee_pct_const
FROM d
