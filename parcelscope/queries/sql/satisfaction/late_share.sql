-- uses: order_wide
SELECT count(*) AS orders, count(*) FILTER (delay > 0) AS late_orders,
       round_even(1000 * late_orders / nullif(orders, 0), 0) / 10 AS late_pct
FROM order_wide
