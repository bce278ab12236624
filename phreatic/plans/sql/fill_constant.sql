-- Missing producer and measure-nature names marked 'inconnu'.
SELECT DISTINCT row_index, coalesce(piezo_producer_name, 'inconnu') AS piezo_producer_name,
       coalesce(piezo_measure_nature_name, 'inconnu') AS piezo_measure_nature_name
FROM well_readings
