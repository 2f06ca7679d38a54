-- The density curves of the three item durations, and of order transit by lateness.
-- uses: item_wide, order_wide
WITH samples AS (
    SELECT unnest(['delay', 'deliver', 'transit']) AS series, unnest([delay, deliver, transit]) AS v
    FROM item_wide
    UNION ALL
    SELECT ['on_time', 'late'][is_late + 1], transit FROM order_wide
),
shapes AS (
    SELECT series, stddev_samp(v) * pow(count(v), -0.2) AS h, min(v) AS lo, max(v) AS hi
    FROM samples GROUP BY series HAVING lo < hi
),
grid AS (
    SELECT *, lo - 3 * h + i * (hi - lo + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS i FROM shapes)
),
curves AS (
    SELECT series, i, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS y
    FROM grid JOIN samples USING (series) GROUP BY ALL
)
SELECT series, i, x, CASE WHEN y < 1e-12 THEN 0 ELSE y END AS density FROM curves
