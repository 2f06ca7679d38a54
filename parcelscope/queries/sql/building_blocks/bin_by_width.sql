-- uses: located_items
SELECT order_id, order_item_id, distance_km, bin, lo, hi
FROM located_items
LEFT JOIN (SELECT range::INT AS bin, (bin - 1) * 250 AS lo, bin * 250 AS hi FROM range(1, 14))
    ON distance_km > lo AND distance_km <= hi
