-- uses: located_items, state_points
SELECT customer_state, count(DISTINCT order_id) AS orders, avg(transit) AS avg_transit,
       avg(distance_km) AS avg_distance, lat, lng
FROM located_items
LEFT JOIN state_points ON state = customer_state
WHERE deliver >= 30 AND customer_state IS NOT NULL
GROUP BY ALL
