SELECT geolocation_zip_code_prefix AS zip,
       avg(geolocation_lat) FILTER (NOT isnan(geolocation_lat)) AS lat,
       avg(geolocation_lng) FILTER (NOT isnan(geolocation_lng)) AS lng
FROM geolocation
GROUP BY ALL
