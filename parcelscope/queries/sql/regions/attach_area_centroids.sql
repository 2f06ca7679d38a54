-- uses: clean_delivered, geo_area_centroids
SELECT order_id, order_item_id,
       cs.lat AS customer_state_lat, cs.lng AS customer_state_lng,
       cc.lat AS customer_city_lat, cc.lng AS customer_city_lng,
       ss.lat AS seller_state_lat, ss.lng AS seller_state_lng,
       sc.lat AS seller_city_lat, sc.lng AS seller_city_lng
FROM clean_delivered
LEFT JOIN geo_area_centroids AS cs ON cs.level = 'state' AND cs.place = customer_state
LEFT JOIN geo_area_centroids AS cc ON cc.level = 'city' AND cc.place = customer_city
LEFT JOIN geo_area_centroids AS ss ON ss.level = 'state' AND ss.place = seller_state
LEFT JOIN geo_area_centroids AS sc ON sc.level = 'city' AND sc.place = seller_city
