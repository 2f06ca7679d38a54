-- uses: fact_order
WITH persons AS (
    SELECT 'all' AS basis, count(*) AS n FROM fact_order GROUP BY customer_unique_id
    UNION ALL
    SELECT 'delivered', count(*) FROM fact_order
    WHERE order_value IS NOT NULL AND order_status = 'delivered'
    GROUP BY customer_unique_id
)
SELECT basis, count(n) AS people, count(*) FILTER (n > 1) AS repeat_people,
       round(repeat_people * 10000 / nullif(people, 0)) / 100 AS repeat_pct,
       round(100 - repeat_pct, 2) AS single_pct
FROM (VALUES ('all'), ('delivered')) AS bases (basis)
LEFT JOIN persons USING (basis)
GROUP BY basis
