-- uses: located_items
SELECT lo::INT AS lo, (lo + 250)::INT AS hi, count(transit) AS n, avg(transit) AS avg_transit
FROM range(0, 3250, 250) AS bins (lo)
LEFT JOIN located_items ON distance_km > lo AND distance_km <= lo + 250
GROUP BY ALL
