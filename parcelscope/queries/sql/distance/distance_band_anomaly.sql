-- uses: located_items
SELECT band, count(transit) AS n, count(*) FILTER (deliver >= 30) AS n_slow,
       avg(transit) AS avg_transit, avg(transit) FILTER (deliver >= 30) AS slow_avg_transit,
       slow_avg_transit / nullif(avg_transit, 0) AS ratio
FROM (VALUES ('mid', 300, 900), ('long', 2000, 'Infinity'::DOUBLE)) AS bands (band, lo, hi)
LEFT JOIN located_items ON distance_km BETWEEN lo AND hi
GROUP BY band
