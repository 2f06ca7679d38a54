-- uses: cohort_items
WITH shapes AS (
    SELECT cohort, stddev_samp(distance_km) * pow(count(distance_km), -0.2) AS h,
           min(distance_km) AS lo, max(distance_km) AS hi
    FROM cohort_items GROUP BY cohort HAVING lo < hi
),
grid AS (
    SELECT *, lo + i * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS i FROM shapes)
),
curves AS (
    SELECT cohort, i, x,
           sum(bar_km * exp(-pow((x - distance_km) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS y
    FROM grid JOIN cohort_items USING (cohort) GROUP BY ALL
)
SELECT cohort, i, x, CASE WHEN y < 1e-9 THEN 0 ELSE y END AS scaled_density FROM curves
