-- uses: located_items
SELECT order_id, customer_state, count(*) AS item_cnt, count(DISTINCT seller_id) AS seller_cnt,
       max(distance_km) AS distance_km, transit, band_transit,
       transit / nullif(band_transit, 0) AS ratio
FROM (
    SELECT *, avg(transit) OVER () AS band_transit
    FROM located_items WHERE distance_km BETWEEN 300 AND 900
)
WHERE deliver >= 30
GROUP BY ALL
