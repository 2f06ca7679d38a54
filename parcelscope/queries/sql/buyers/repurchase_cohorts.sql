-- uses: fact_order
WITH purchases AS (
    SELECT *, order_purchase_ts::DATE AS day
    FROM fact_order WHERE order_status = 'delivered' AND order_value IS NOT NULL
),
firsts AS (
    SELECT *, (SELECT min(later.day) FROM purchases AS later
               WHERE later.customer_unique_id = own.customer_unique_id AND later.day > own.day) AS back
    FROM purchases AS own
    QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_ts, order_id) = 1
),
members AS (
    SELECT unnest(['review_score', 'is_late', 'order_ym']) AS factor,
           unnest([coalesce(review_score::VARCHAR, '(none)'), is_late::VARCHAR, order_ym]) AS cohort,
           coalesce(back, DATE '2018-06-30') - day AS days, back
    FROM firsts
),
steps AS (
    SELECT factor, cohort, days, count(*) AS leaving, count(back) AS r,
           sum(count(*)) OVER (PARTITION BY factor, cohort ORDER BY days DESC) AS n
    FROM members GROUP BY factor, cohort, days
)
SELECT factor, cohort, horizon::INT AS horizon_days, sum(leaving)::BIGINT AS people,
       (sum(leaving) FILTER (days >= horizon))::BIGINT AS at_risk,
       sum(if(days <= horizon, r, 0))::BIGINT AS returned,
       1 - product(if(days <= horizon, 1 - r / n, 1)) AS repurchase_rate
FROM steps, range(30, 600, 30) AS horizons(horizon)
GROUP BY factor, cohort, horizon HAVING at_risk > 0
