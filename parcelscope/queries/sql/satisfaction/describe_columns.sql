-- uses: clean_delivered
WITH measures AS (
    SELECT epoch(COLUMNS('^order_.*(stamp|_at|_date)$')),
           COLUMNS(['price', 'freight_value', 'item_value', 'review_score'])::DOUBLE,
           delay, deliver, transit, preprocessing
    FROM (VALUES (1))
    LEFT JOIN clean_delivered ON true
)
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max_value
FROM measures UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
