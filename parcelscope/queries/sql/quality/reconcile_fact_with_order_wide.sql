-- uses: fact_order, order_wide
SELECT order_ym, count(*) AS fact_orders, count(w.order_id) AS study_orders,
       count(*) FILTER (f.is_late <> w.is_late) AS late_differs,
       count(*) FILTER (f.is_prolonged <> (w.deliver >= 30)::INT) AS slow_differs,
       count(*) FILTER (f.review_score <> w.review_score) AS review_differs,
       count(*) FILTER (f.order_value <> w.order_value) AS value_differs
FROM fact_order AS f
LEFT JOIN order_wide AS w ON w.order_id = f.order_id
GROUP BY order_ym
