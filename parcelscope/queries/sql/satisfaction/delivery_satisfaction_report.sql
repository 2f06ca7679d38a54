-- uses: item_wide, clean_delivered, order_wide
SELECT (SELECT count(*) FROM item_wide) AS wide_items,
       (SELECT count(*) FROM clean_delivered) AS clean_items,
       count(*) AS orders, count(*) FILTER (delay > 0) AS late_orders,
       round_even(1000 * late_orders / nullif(orders, 0), 0) / 10 AS late_pct,
       avg(review_score) FILTER (delay <= 0) AS on_time_review,
       avg(review_score) FILTER (delay > 0) AS late_review,
       count(*) FILTER (deliver >= 30) AS slow_orders,
       median(review_score) FILTER (deliver >= 30) AS slow_median_review,
       sum(transit) / nullif(sum(deliver), 0) AS transit_share
FROM order_wide
