-- uses: cohort_items
WITH boxed AS (
    SELECT cohort, measure, v,
           quantile_cont(v, [0.25, 0.5, 0.75]) OVER (PARTITION BY cohort, measure) AS q,
           v BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM cohort_items
    UNPIVOT (v FOR measure IN (delay, deliver, transit, preprocessing, distance_km))
)
SELECT cohort, measure, count(*) AS n, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(v) FILTER (inside) AS whisker_lo, max(v) FILTER (inside) AS whisker_hi,
       count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
GROUP BY ALL
