SELECT level, place, count(*) AS points,
       avg(geolocation_lat) FILTER (NOT isnan(geolocation_lat)) AS lat,
       avg(geolocation_lng) FILTER (NOT isnan(geolocation_lng)) AS lng
FROM (
    SELECT 'state' AS level, geolocation_state AS place, * FROM geolocation
    UNION ALL
    SELECT 'city', geolocation_city, * FROM geolocation
)
WHERE place IS NOT NULL
GROUP BY ALL
