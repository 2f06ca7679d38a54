-- uses: cohort_items
WITH bins AS (
    SELECT cohort, unnest(range(0, ceil(max(distance_km))::INT, 100))::INT AS lo
    FROM cohort_items GROUP BY cohort
)
SELECT bins.cohort, lo, lo + 100 AS hi, count(distance_km) AS n,
       row_number() OVER (PARTITION BY bins.cohort ORDER BY n DESC, lo) = 1 AS is_modal
FROM bins
LEFT JOIN cohort_items AS c
    ON c.cohort = bins.cohort AND distance_km > lo AND distance_km <= lo + 100
GROUP BY bins.cohort, lo
