-- needs: cleaned_sales
WITH stations AS (
  SELECT DISTINCT CAST(geometry->'$.coordinates[0]' AS DOUBLE) AS lon, CAST(geometry->'$.coordinates[1]' AS DOUBLE) AS lat
  FROM opendata_records WHERE dataset = 'transit_stations' AND geometry->>'$.type' = 'Point'),
places AS (
  SELECT DISTINCT longitude, latitude FROM cleaned_sales
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
nearest AS (
  SELECT longitude, latitude, min(2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(lat - latitude) / 2), 2)
    + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(lon - longitude) / 2), 2))))) AS distance
  FROM places CROSS JOIN stations GROUP BY ALL)
SELECT CAST(floor(distance / 100) * 100 AS BIGINT) AS distance_m, count(*) AS nb_ventes, median(prix_m2) AS prix_m2_median
FROM cleaned_sales JOIN nearest USING (longitude, latitude)
GROUP BY ALL
