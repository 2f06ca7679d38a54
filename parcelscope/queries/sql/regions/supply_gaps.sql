-- uses: located_items
WITH items AS (
    SELECT *, product_category_name_english AS category
    FROM located_items WHERE distance_km IS NOT NULL
),
nearest AS (
    SELECT category, customer_zip_code_prefix, min(2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)
           )))) AS km
    FROM (SELECT DISTINCT category, customer_zip_code_prefix FROM items)
    JOIN (SELECT DISTINCT category, seller_zip_code_prefix FROM items) USING (category)
    JOIN geo_zip AS a ON a.zip = seller_zip_code_prefix
    JOIN geo_zip AS b ON b.zip = customer_zip_code_prefix
    GROUP BY ALL
)
SELECT customer_state, category, count(*) AS item_cnt, avg(distance_km) AS avg_distance,
       avg(km) AS avg_nearest, count(*) FILTER (km >= 300) AS uncovered_items,
       count(*) FILTER (distance_km >= 2000) AS long_items,
       count(*) FILTER (distance_km >= 2000 AND km >= 2000) AS structural_items
FROM items JOIN nearest USING (category, customer_zip_code_prefix)
WHERE customer_state IS NOT NULL GROUP BY ALL
