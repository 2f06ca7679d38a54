-- uses: fact_order
WITH buyers AS (
    SELECT customer_unique_id,
           (DATE '2018-06-30' - max(order_purchase_ts)::DATE)::INT AS recency,
           count(*) AS frequency,
           first(order_value ORDER BY order_purchase_ts, order_id) AS monetary,
           avg(review_score) AS avg_review,
           avg(delivery_days) FILTER (transit_day > 0) AS avg_delivery
    FROM fact_order
    WHERE order_value IS NOT NULL AND order_status = 'delivered'
    GROUP BY ALL
)
SELECT *,
       ntile(10) OVER (ORDER BY recency DESC, customer_unique_id)::INT AS r_score,
       least(frequency, 3)::INT AS f_score,
       ntile(10) OVER (ORDER BY monetary, customer_unique_id)::INT AS m_score,
       (frequency > 1)::INT AS is_repeat
FROM buyers
