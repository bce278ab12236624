-- Readings without a producer name, with their station code.
SELECT DISTINCT row_index, piezo_station_bss_code FROM well_readings WHERE piezo_producer_name IS NULL
