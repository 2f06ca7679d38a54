-- uses: clean_delivered, geo_zip
SELECT order_id, order_item_id, a.lat AS seller_zip_code_lat, a.lng AS seller_zip_code_lng,
       b.lat AS customer_zip_code_lat, b.lng AS customer_zip_code_lng
FROM clean_delivered
LEFT JOIN geo_zip AS a ON a.zip = seller_zip_code_prefix
LEFT JOIN geo_zip AS b ON b.zip = customer_zip_code_prefix
