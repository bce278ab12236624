-- Readings that carry a target category.
SELECT DISTINCT row_index, piezo_groundwater_level_category FROM well_readings
WHERE piezo_groundwater_level_category IS NOT NULL
