-- uses: cohort_items
SELECT cohort, round_even(median(distance_km), 0) AS median_km
FROM cohort_items
WHERE distance_km IS NOT NULL
GROUP BY cohort
