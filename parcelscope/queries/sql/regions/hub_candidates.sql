-- uses: hub_map
SELECT customer_state, row_number() OVER (ORDER BY orders DESC, customer_state)::INT AS state_rank,
       orders, avg_transit, avg_distance
FROM hub_map
QUALIFY state_rank <= 10
