-- Means are rounded from whole cents and ten-thousandths of a day, so that halves are exact.
-- uses: kept_orders
SELECT review_score, count(*) AS total_order,
       count(*) FILTER (order_status = 'canceled') AS canceled_order,
       round(canceled_order * 10000 / total_order) / 100 AS canceled_rate,
       sum(lost_value)::DECIMAL(22, 2) AS canceled_value,
       sum(order_value)::DECIMAL(22, 2) AS total_revenue,
       round((sum(order_value) * 100)::BIGINT / (count(order_value) * 10)) / 10 AS avg_monetary,
       round((sum(kept_delivery) * 10000)::BIGINT / (count(kept_delivery) * 1000)) / 10
           AS avg_delivery
FROM kept_orders
GROUP BY review_score
HAVING review_score IS NOT NULL
