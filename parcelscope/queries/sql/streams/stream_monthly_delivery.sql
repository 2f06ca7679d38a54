-- uses: kept_orders
SELECT order_ym, count(*) AS orders,
       round(100 * sum(kept_review) / count(kept_review)) / 100 AS avg_review,
       round((sum(kept_delivery) * 10000)::BIGINT / (count(kept_delivery) * 1000)) / 10
           AS avg_delivery,
       sum(lost_value)::DECIMAL(22, 2) AS canceled_revenue
FROM kept_orders
GROUP BY order_ym
