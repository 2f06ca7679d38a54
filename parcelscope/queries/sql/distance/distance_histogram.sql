-- uses: cohort_items
WITH starts AS (
    SELECT cohort, bar_km, unnest(range(0, ceil(max(distance_km))::INT, bar_km))::INT AS lo
    FROM cohort_items GROUP BY cohort, bar_km
),
bins AS (
    SELECT cohort, lo, lo + bar_km AS hi, lo = max(lo) OVER (PARTITION BY cohort) AS is_last
    FROM starts
)
SELECT cohort, lo, hi, count(*) FILTER (distance_km >= lo AND (distance_km < hi OR is_last)) AS n
FROM bins
JOIN cohort_items USING (cohort)
GROUP BY ALL
