-- uses: fact_order
WITH durations AS (
    SELECT review_score, unnest(['transit', 'preprocessing', 'total']) AS stage,
           unnest([transit_day, preprocessing_day, delivery_days]) AS days
    FROM fact_order
    WHERE order_status <> 'canceled' AND transit_day > 0
),
gaps AS (
    SELECT stage, avg(days) FILTER (review_score = 1) AS low_mean,
           avg(days) FILTER (review_score = 5) AS high_mean, low_mean - high_mean AS gap
    FROM (VALUES ('transit'), ('preprocessing'), ('total')) AS stages (stage)
    LEFT JOIN durations USING (stage)
    GROUP BY stage
)
SELECT *, 100 * gap / (SELECT nullif(gap, 0) FROM gaps WHERE stage = 'total') AS share_pct
FROM gaps
