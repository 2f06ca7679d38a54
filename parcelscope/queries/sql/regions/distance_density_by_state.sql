-- uses: located_items
WITH samples AS (
    SELECT customer_state, distance_km AS v,
           300 * ceil(max(distance_km) FILTER (deliver >= 30) OVER () / 300) AS edge
    FROM located_items
),
shapes AS (
    SELECT customer_state, stddev_samp(v) * pow(count(v), -0.2) AS h, min(v) AS lo, max(v) AS hi,
           300 * count(*) FILTER (v <= edge) AS area
    FROM samples WHERE edge > 0 GROUP BY customer_state HAVING lo < hi
),
grid AS (
    SELECT *, lo + i * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS i FROM shapes)
),
curves AS (
    SELECT customer_state, i, x,
           avg(area * exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS y
    FROM grid JOIN samples USING (customer_state) GROUP BY ALL
)
SELECT customer_state, i, x, CASE WHEN y < 1e-9 THEN 0 ELSE y END AS scaled_density FROM curves
