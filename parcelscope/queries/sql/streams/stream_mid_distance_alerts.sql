-- uses: latest_updates, zip_routes
WITH shipped AS (
    SELECT order_id, max(distance_km) AS distance_km, order_purchase_timestamp AS purchase,
           order_delivered_customer_date AS arrival
    FROM latest_updates
    JOIN customers USING (customer_id)
    JOIN order_items USING (order_id)
    JOIN sellers USING (seller_id)
    JOIN zip_routes USING (seller_zip_code_prefix, customer_zip_code_prefix)
    WHERE order_delivered_carrier_date IS NOT NULL AND order_status <> 'canceled'
    GROUP BY ALL
),
timed AS (
    SELECT order_id, distance_km,
           epoch(coalesce(arrival, (SELECT max(changed_at) FROM order_updates)) - purchase) / 86400
               AS elapsed_days,
           arrival IS NULL AS is_open
    FROM shipped
)
SELECT * FROM timed WHERE distance_km BETWEEN 300 AND 900 AND elapsed_days >= 30
