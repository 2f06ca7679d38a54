-- uses: clean_delivered
WITH boxed AS (
    SELECT customer_state, transit AS v,
           quantile_cont(v, [0.25, 0.5, 0.75]) OVER (PARTITION BY customer_state) AS q,
           v BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM clean_delivered
    WHERE customer_state IS NOT NULL
)
SELECT customer_state,
       row_number() OVER (ORDER BY avg(round(v * 86400)), customer_state)::INT AS state_rank,
       count(*) AS n, avg(v) AS avg_transit, q[1] AS q1, q[2] AS median, q[3] AS q3,
       min(v) FILTER (inside) AS whisker_lo, max(v) FILTER (inside) AS whisker_hi,
       count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
GROUP BY customer_state, q
