-- uses: geo_zip, order_items_geo, fact_order, dim_customer_rfm
-- uses: agg_review_score, agg_monthly, agg_state, dim_seller
SELECT 'geo_zip' AS table_name, count(*) AS row_count, count(lat) AS control_count,
       sum(lat) AS control_total
FROM geo_zip
UNION ALL
SELECT 'order_items_geo', count(*), count(distance_km), sum(distance_km) FROM order_items_geo
UNION ALL
SELECT 'fact_order', count(*), count(order_value), sum(order_value) FROM fact_order
UNION ALL
SELECT 'dim_customer_rfm', count(*), count(monetary), sum(monetary) FROM dim_customer_rfm
UNION ALL
SELECT 'agg_review_score', count(*), count(total_revenue), sum(total_revenue) FROM agg_review_score
UNION ALL
SELECT 'agg_monthly', count(*), count(canceled_revenue), sum(canceled_revenue) FROM agg_monthly
UNION ALL
SELECT 'agg_state', count(*), count(customer_cnt), sum(customer_cnt) FROM agg_state
UNION ALL
SELECT 'dim_seller', count(*), count(lng), sum(lng) FROM dim_seller
