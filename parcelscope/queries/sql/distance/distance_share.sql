-- uses: cohort_items
SELECT cohort, count(order_id) AS item_cnt, count(distance_km) AS measured, limit_km,
       count(*) FILTER (distance_km >= limit_km) AS items_over,
       round_even(10000 * items_over / nullif(item_cnt, 0), 0) / 100 AS over_pct
FROM (VALUES ('all', 100), ('slow', 300)) AS limits (cohort, limit_km)
LEFT JOIN cohort_items USING (cohort)
GROUP BY cohort, limit_km
