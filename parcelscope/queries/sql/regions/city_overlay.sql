-- uses: delivery_map_layers
SELECT cohort, place AS city, lat, lng,
       coalesce(max(item_cnt) FILTER (role = 'customer'), 0) AS bought_items,
       max(avg_transit) FILTER (role = 'customer') AS bought_transit,
       coalesce(max(item_cnt) FILTER (role = 'seller'), 0) AS sold_items,
       max(avg_transit) FILTER (role = 'seller') AS sold_transit
FROM delivery_map_layers
WHERE level = 'city'
GROUP BY ALL
