-- The located items, once for each cohort that they are in.
-- uses: located_items
SELECT 'all' AS cohort, 100 AS bar_km, * FROM located_items
UNION ALL
SELECT 'slow', 300, * FROM located_items WHERE deliver >= 30
