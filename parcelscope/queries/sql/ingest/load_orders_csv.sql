-- uses: csv_cells
SELECT record_id,
       max(text) FILTER (column_name = 'order_id') AS order_id,
       max(text) FILTER (column_name = 'customer_id') AS customer_id,
       max(text) FILTER (column_name = 'order_status') AS order_status,
       max(as_time) FILTER (column_name = 'order_purchase_timestamp') AS order_purchase_timestamp,
       max(as_time) FILTER (column_name = 'order_approved_at') AS order_approved_at,
       max(as_time) FILTER (column_name = 'order_delivered_carrier_date')
           AS order_delivered_carrier_date,
       max(as_time) FILTER (column_name = 'order_delivered_customer_date')
           AS order_delivered_customer_date,
       max(as_time) FILTER (column_name = 'order_estimated_delivery_date')
           AS order_estimated_delivery_date,
       count(given) FILTER (as_time IS NULL AND column_name SIMILAR TO 'order_.*(stamp|_at|_date)')
           ::INT AS bad_times
FROM csv_cells
WHERE source_name = 'market_orders' AND is_whole
GROUP BY record_id
