-- uses: located_items, state_points
WITH states AS (
    SELECT customer_state AS state, avg(round(transit * 86400)) / 86400 AS avg_transit,
           avg(distance_km) AS avg_distance
    FROM located_items WHERE customer_state IS NOT NULL GROUP BY ALL
),
entries AS (
    SELECT *, unnest(['Fast_States', 'Slow_States', 'Fastest_Ten', 'Remote_States']) AS category,
           unnest([avg_transit, -avg_transit, avg_transit, -avg_distance]) AS sort_key,
           unnest([6, 6, 10, 8]) AS places
    FROM states
)
SELECT category, state,
       row_number() OVER (PARTITION BY category ORDER BY sort_key, state)::INT AS list_rank,
       avg_transit, avg_distance, lat, lng
FROM entries
LEFT JOIN state_points USING (state)
WHERE sort_key IS NOT NULL
QUALIFY list_rank <= places
