-- uses: located_items
WITH fitted AS (
    SELECT *, regr_intercept(transit, distance_km) OVER () AS intercept,
           regr_slope(transit, distance_km) OVER () AS slope,
           intercept + slope * distance_km AS expected
    FROM located_items
    WHERE distance_km IS NOT NULL
    QUALIFY min(distance_km) OVER () < max(distance_km) OVER ()
)
SELECT CASE WHEN distance_km >= 2000 THEN 'long'
            WHEN distance_km > 900 THEN 'other'
            WHEN distance_km >= 300 THEN 'mid'
            ELSE 'near' END AS tier,
       is_slow, count(*) AS n, avg(transit) AS avg_transit, avg(expected) AS expected_transit,
       sqrt(avg(pow(transit - expected, 2))) AS rmse, intercept, slope
FROM fitted
GROUP BY ALL
