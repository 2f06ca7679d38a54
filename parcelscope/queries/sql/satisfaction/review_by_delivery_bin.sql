-- uses: delivery_bins, order_wide
WITH boxed AS (
    SELECT delivery_bins.*, order_id, review_score AS v,
           quantile_cont(v, [0.25, 0.5, 0.75]) OVER (PARTITION BY bin) AS q,
           v BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM delivery_bins
    LEFT JOIN order_wide ON deliver > lo AND deliver <= hi
)
SELECT bin, lo, hi, label, count(order_id) AS orders, count(v) AS n, avg(v) AS avg_review,
       q[1] AS q1, q[2] AS median, q[3] AS q3, min(v) FILTER (inside) AS whisker_lo,
       max(v) FILTER (inside) AS whisker_hi, count(*) FILTER (NOT inside) AS n_outliers
FROM boxed
GROUP BY ALL
