-- Total, share of site 0, mean and sample variance of the three site volumes.
WITH d AS (
  SELECT DISTINCT row_index, prelev_volume_0 AS v0, prelev_volume_1 AS v1, prelev_volume_2 AS v2,
         prelev_other_volume_sum AS o
  FROM well_readings
)
SELECT row_index,
       v0 + v1 + v2 + o AS total_volume,
       CASE WHEN v0 + v1 + v2 + o <> 0 THEN v0 / (v0 + v1 + v2 + o) END AS largest_ratio,
       (v0 + v1 + v2) / 3 AS volume_mean,
       list_aggregate(list_filter([v0, v1, v2], lambda x: x IS NOT NULL), 'var_samp') AS volume_variance
FROM d
