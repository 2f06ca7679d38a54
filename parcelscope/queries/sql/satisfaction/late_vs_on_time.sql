-- uses: order_wide
SELECT is_late, count(*) AS orders,
       round_even(1000 * count(*) / (SELECT count(*) FROM order_wide), 0) / 10 AS share_pct,
       avg(review_score) AS avg_review, avg(deliver) AS avg_deliver
FROM order_wide
GROUP BY is_late
