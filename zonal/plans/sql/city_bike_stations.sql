-- Bike-share stations of the city's communes with capacity and position.
SELECT record_id,
    json_extract_string(fields, '$.stationcode') AS id_station,
    json_extract_string(fields, '$.name') AS nom_station,
    TRY_CAST(TRY_CAST(json_extract_string(fields, '$.capacity') AS DOUBLE) AS INTEGER) AS capacity,
    json_extract_string(fields, '$.nom_arrondissement_communes') AS arrondissement_nom,
    json_extract_string(fields, '$.code_insee_commune') AS code_insee_commune,
    CAST(json_extract(geometry, '$.coordinates[0]') AS DOUBLE) AS longitude,
    CAST(json_extract(geometry, '$.coordinates[1]') AS DOUBLE) AS latitude
FROM opendata_records
WHERE dataset = 'bike_stations' AND starts_with(json_extract_string(fields, '$.code_insee_commune'), '75')
