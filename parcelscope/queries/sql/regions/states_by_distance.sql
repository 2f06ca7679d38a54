-- uses: located_items
SELECT customer_state,
       row_number() OVER (ORDER BY avg(distance_km) DESC NULLS LAST, customer_state)::INT
           AS state_rank,
       count(*) AS item_cnt, count(distance_km) AS measured, avg(distance_km) AS avg_distance
FROM located_items
WHERE customer_state IS NOT NULL
GROUP BY customer_state
