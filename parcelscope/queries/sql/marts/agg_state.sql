-- uses: fact_order, order_items_geo
WITH buying AS (
    SELECT customer_state AS state, count(DISTINCT customer_unique_id) AS n
    FROM fact_order GROUP BY ALL
),
selling AS (
    SELECT seller_state AS state, count(DISTINCT seller_id) AS n FROM order_items_geo GROUP BY ALL
)
SELECT state, coalesce(buying.n, 0) AS customer_cnt, coalesce(selling.n, 0) AS seller_cnt
FROM buying
FULL JOIN selling USING (state)
WHERE state IS NOT NULL
