-- uses: agg_monthly
WITH peak AS (
    SELECT * FROM agg_monthly WHERE avg_delivery IS NOT NULL
    ORDER BY avg_delivery DESC, order_ym LIMIT 1
)
SELECT m.order_ym, m.avg_delivery, m.avg_review,
       round(m.avg_delivery - peak.avg_delivery, 1) AS delivery_change,
       round(m.avg_review - peak.avg_review, 2) AS review_change
FROM agg_monthly AS m
JOIN peak ON m.order_ym >= peak.order_ym
