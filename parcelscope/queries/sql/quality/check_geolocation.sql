-- uses: geo_zip
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state,
           geolocation_lat AS lat, geolocation_lng AS lng
    FROM geolocation WHERE NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)
),
centres AS (
    SELECT zip, count(*) AS points, median(lat) AS median_lat, median(lng) AS median_lng
    FROM points GROUP BY zip
),
states AS (
    SELECT zip, state FROM points WHERE state IS NOT NULL GROUP BY zip, state
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY count(*) DESC, state) = 1
),
ends AS (
    SELECT zip, 'mean' AS kind, lat, lng FROM geo_zip
    UNION ALL SELECT zip, 'point', lat, lng FROM points
    UNION ALL SELECT zip, 'state', lat, lng
    FROM states JOIN (SELECT state, median(lat) AS lat, median(lng) AS lng FROM points GROUP BY state)
        USING (state)
),
distances AS (
    SELECT zip, max(km) FILTER (kind = 'mean') AS shift_km,
           max(km) FILTER (kind = 'point') AS farthest_km, max(km) FILTER (kind = 'state') AS state_km
    FROM (SELECT zip, kind, round(2 * 6371 * asin(sqrt(least(1,
                     pow(sin(radians(lat - median_lat) / 2), 2) + cos(radians(lat))
                     * cos(radians(median_lat)) * pow(sin(radians(lng - median_lng) / 2), 2)))), 3) AS km
          FROM ends JOIN centres USING (zip))
    GROUP BY zip
)
SELECT zip, coalesce(points, 0) AS points, state, median_lat, median_lng,
       shift_km, farthest_km, state_km,
       (SELECT count(*) FROM customers WHERE customer_zip_code_prefix = zip) AS customer_cnt,
       (SELECT count(*) FROM sellers WHERE seller_zip_code_prefix = zip) AS seller_cnt
FROM geo_zip LEFT JOIN centres USING (zip) LEFT JOIN states USING (zip) LEFT JOIN distances USING (zip)
