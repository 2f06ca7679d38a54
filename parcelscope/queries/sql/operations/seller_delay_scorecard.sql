-- uses: clean_delivered
SELECT seller_id, sum(units)::BIGINT AS item_cnt, count(*) AS orders,
       count(*) FILTER (deliver >= 30) AS slow_orders, count(*) FILTER (delay > 0) AS late_orders,
       avg(preprocessing) AS avg_preprocessing, avg(transit) AS avg_transit,
       median(transit) AS median_transit, avg(review_score) AS avg_review
FROM (
    SELECT seller_id, order_id, delay, deliver, transit, preprocessing, review_score,
           count(*) AS units
    FROM clean_delivered GROUP BY ALL
)
GROUP BY seller_id
