-- uses: fact_order
SELECT CASE WHEN count(transit_day) > 0 THEN count(*) FILTER (transit_day <= 0) END AS bad_transit,
       nullif(count(*), 0) - count(order_purchase_ts) AS null_ts
FROM fact_order
