-- uses: csv_rows
WITH keyed AS (
    SELECT DISTINCT source_name, cell,
           CASE source_name
               WHEN 'market_orders' THEN cell['order_id']
               WHEN 'customers' THEN cell['customer_id']
               WHEN 'sellers' THEN cell['seller_id']
               WHEN 'order_items' THEN cell['order_id'] || '/' || cell['order_item_id']
           END AS id
    FROM csv_rows
),
sound AS (
    SELECT * FROM keyed WHERE id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY source_name, id) = 1
),
points AS (
    SELECT cell['geolocation_zip_code_prefix'] AS zip,
           radians(avg(cell['geolocation_lat']::DOUBLE)) AS lat,
           radians(avg(cell['geolocation_lng']::DOUBLE)) AS lng
    FROM csv_rows WHERE source_name = 'geolocation' GROUP BY ALL
),
scores AS (
    SELECT cell['order_id'] AS id, max(cell['review_score']::INT) AS score
    FROM csv_rows WHERE source_name = 'order_reviews' GROUP BY ALL
),
sales AS (
    SELECT i.cell['order_id'] AS id, lat, lng,
           i.cell['price']::DECIMAL(12, 2) + i.cell['freight_value']::DECIMAL(12, 2) AS amount
    FROM sound AS i
    JOIN sound AS s ON s.source_name = 'sellers' AND s.id = i.cell['seller_id']
    LEFT JOIN points ON zip = s.cell['seller_zip_code_prefix']
    WHERE i.source_name = 'order_items'
),
placed AS (
    SELECT o.id, o.cell['order_purchase_timestamp'][:7] AS order_ym,
           c.cell['customer_unique_id'] AS person,
           o.cell['order_status'] = 'canceled' AS canceled,
           o.cell['order_delivered_customer_date'][:10]
               > o.cell['order_estimated_delivery_date'][:10] AS late,
           sum(amount) AS amount,
           max(2 * 6371 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2)
               + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2)))) AS km
    FROM sound AS o
    JOIN sound AS c ON c.source_name = 'customers' AND c.id = o.cell['customer_id']
    LEFT JOIN sales AS a ON a.id = o.id
    LEFT JOIN points AS b ON b.zip = c.cell['customer_zip_code_prefix']
    WHERE o.source_name = 'market_orders'
    GROUP BY ALL
)
SELECT order_ym, count(*) AS orders, count(DISTINCT person) AS people,
       count(*) FILTER (canceled) AS canceled_orders, count(*) FILTER (late) AS late_orders,
       sum(amount)::DECIMAL(22, 2) AS total_value, avg(score) AS avg_review, avg(km) AS avg_distance
FROM placed
LEFT JOIN scores USING (id)
WHERE order_ym BETWEEN '2017-01' AND '2018-06'
GROUP BY order_ym
