-- The clean items with their distance.
-- uses: clean_delivered, zip_routes
SELECT *
FROM clean_delivered
LEFT JOIN zip_routes USING (seller_zip_code_prefix, customer_zip_code_prefix)
