-- uses: kept_orders
SELECT CASE WHEN distance_km >= 2000 THEN 'long'
            WHEN distance_km > 900 THEN 'other'
            WHEN distance_km >= 300 THEN 'mid'
            WHEN distance_km >= 0 THEN 'near'
            ELSE 'unknown' END AS tier,
       count(*) AS orders, avg(kept_delivery) AS avg_delivery, avg(kept_review) AS avg_review
FROM kept_orders
GROUP BY ALL
