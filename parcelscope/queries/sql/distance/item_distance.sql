-- uses: attach_zip_centroids, located_items
SELECT attach_zip_centroids.*, distance_km, nullif(ceil(distance_km / 100)::INT, 0) AS distance_bin
FROM attach_zip_centroids
JOIN located_items USING (order_id, order_item_id)
