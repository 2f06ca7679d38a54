-- uses: located_items, states_by_distance
WITH bins AS (
    SELECT customer_state, state_rank, edge, unnest(range(0, edge, 300))::INT AS lo
    FROM (
        SELECT *, (SELECT 300 * ceil(max(distance_km) / 300)::INT
                   FROM located_items WHERE deliver >= 30) AS edge
        FROM states_by_distance
    )
)
SELECT customer_state, lo, lo + 300 AS hi, state_rank,
       count(*) FILTER (distance_km >= lo AND distance_km < lo + 300
                        OR distance_km = edge AND lo + 300 = edge) AS n
FROM bins
JOIN located_items USING (customer_state)
GROUP BY ALL
