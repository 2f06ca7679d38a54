-- The distance for each pair of zip prefixes that occurs between a seller and a customer.
-- uses: geo_zip
SELECT seller_zip_code_prefix, customer_zip_code_prefix,
       2 * 6371 * asin(sqrt(CASE WHEN hav > 1 THEN 1 ELSE hav END)) AS distance_km
FROM (
    SELECT pair.*,
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
               AS hav
    FROM (
        SELECT DISTINCT seller_zip_code_prefix, customer_zip_code_prefix
        FROM (
            SELECT order_id, customer_id FROM market_orders
            UNION
            SELECT order_id, customer_id FROM order_updates
        )
        JOIN customers USING (customer_id)
        JOIN order_items USING (order_id)
        JOIN sellers USING (seller_id)
    ) AS pair
    JOIN geo_zip AS a ON a.zip = seller_zip_code_prefix
    JOIN geo_zip AS b ON b.zip = customer_zip_code_prefix
)
