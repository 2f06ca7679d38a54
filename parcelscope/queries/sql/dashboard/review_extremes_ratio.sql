-- uses: kept_orders
SELECT 100 * avg(is_canceled) FILTER (review_score = 1) AS low_cancel_pct,
       100 * avg(is_canceled) FILTER (review_score = 5) AS high_cancel_pct,
       low_cancel_pct / nullif(high_cancel_pct, 0) AS cancel_rate_ratio,
       avg(kept_delivery) FILTER (review_score = 1) AS low_delivery,
       avg(kept_delivery) FILTER (review_score = 5) AS high_delivery,
       low_delivery / nullif(high_delivery, 0) AS delivery_ratio
FROM kept_orders
