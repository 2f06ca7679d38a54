-- The fact of the orders as 'stored', and as 'refreshed' by the change feed.
-- uses: latest_updates, zip_routes
WITH versions AS (
    SELECT 'stored' AS version, * FROM market_orders
    UNION ALL BY NAME
    SELECT 'refreshed' AS version, * FROM market_orders ANTI JOIN order_updates USING (order_id)
    UNION ALL BY NAME
    SELECT 'refreshed' AS version, * FROM latest_updates
),
placed AS (
    SELECT *,
           date_sub('second', order_approved_at, order_delivered_carrier_date) AS packing_s,
           date_sub('second', order_delivered_carrier_date, order_delivered_customer_date)
               AS road_s,
           date_sub('second', order_approved_at, order_delivered_customer_date) AS total_s,
           (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS past
    FROM versions
    JOIN customers USING (customer_id)
    WHERE order_purchase_timestamp::DATE BETWEEN '2017-01-01' AND '2018-06-30'
),
baskets AS (
    SELECT version, order_id,
           sum(price + freight_value)::DECIMAL(22, 2) AS order_value,
           max(distance_km) AS distance_km,
           first(seller_state ORDER BY seller_state IS NULL, price DESC, order_item_id) AS origin
    FROM placed
    JOIN order_items USING (order_id)
    JOIN sellers USING (seller_id)
    LEFT JOIN zip_routes USING (seller_zip_code_prefix, customer_zip_code_prefix)
    GROUP BY ALL
)
SELECT version, order_id, customer_unique_id, customer_state, origin AS seller_state, order_status,
       order_purchase_timestamp AS order_purchase_ts,
       strftime(order_purchase_timestamp, '%Y-%m') AS order_ym,
       (order_status = 'canceled')::INT AS is_canceled,
       date_sub('hour', order_purchase_timestamp, order_approved_at) AS approving_time_h,
       sign(packing_s) * ((abs(packing_s) * 10000 + 43200) // 86400) / 10000 AS preprocessing_day,
       sign(road_s) * ((abs(road_s) * 10000 + 43200) // 86400) / 10000 AS transit_day,
       sign(total_s) * ((abs(total_s) * 10000 + 43200) // 86400) / 10000 AS delivery_days,
       past AS estimate_diff,
       coalesce(past > 0, false)::INT AS is_late,
       coalesce(total_s >= 30 * 86400, false)::INT AS is_prolonged,
       order_value, distance_km,
       (SELECT max(review_score) FROM order_reviews AS r WHERE r.order_id = placed.order_id)
           AS review_score
FROM placed
LEFT JOIN baskets USING (version, order_id)
