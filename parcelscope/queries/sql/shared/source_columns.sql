-- The name and type of every column of the nine sources.
SELECT table_name AS source_name, column_name, data_type
FROM information_schema.columns
WHERE table_name IN ('market_orders', 'order_items', 'customers', 'sellers', 'products',
                     'category_translation', 'order_reviews', 'order_payments', 'geolocation')
