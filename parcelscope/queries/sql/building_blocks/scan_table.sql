-- uses: source_columns
WITH every_row AS (
    SELECT 'market_orders' AS source_name, COLUMNS(*)::VARCHAR FROM market_orders
    UNION ALL BY NAME
    SELECT 'order_items' AS source_name, COLUMNS(*)::VARCHAR FROM order_items
    UNION ALL BY NAME
    SELECT 'customers' AS source_name, COLUMNS(*)::VARCHAR FROM customers
    UNION ALL BY NAME
    SELECT 'sellers' AS source_name, COLUMNS(*)::VARCHAR FROM sellers
    UNION ALL BY NAME
    SELECT 'products' AS source_name, COLUMNS(*)::VARCHAR FROM products
    UNION ALL BY NAME
    SELECT 'category_translation' AS source_name, * FROM category_translation
    UNION ALL BY NAME
    SELECT 'order_reviews' AS source_name, COLUMNS(*)::VARCHAR FROM order_reviews
    UNION ALL BY NAME
    SELECT 'order_payments' AS source_name, COLUMNS(*)::VARCHAR FROM order_payments
    UNION ALL BY NAME
    SELECT 'geolocation' AS source_name, COLUMNS(*)::VARCHAR FROM geolocation
),
cells AS (
    SELECT *, true AS present
    FROM every_row UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (source_name))))
)
SELECT source_name, count(present) AS n_rows, column_name, count(v) AS non_null,
       count(DISTINCT v) AS distinct_values
FROM source_columns
LEFT JOIN cells USING (source_name, column_name)
GROUP BY ALL
