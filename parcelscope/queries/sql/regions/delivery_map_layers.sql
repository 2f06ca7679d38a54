-- uses: cohort_items, geo_area_centroids
WITH visits AS (
    SELECT cohort, round(transit * 86400) AS seconds,
           unnest(['customer', 'customer', 'seller', 'seller']) AS role,
           unnest(['state', 'city', 'state', 'city']) AS level,
           unnest([customer_state, customer_city, seller_state, seller_city]) AS place
    FROM cohort_items
),
places AS (
    SELECT cohort, role, level, place, lat, lng, count(*) AS item_cnt,
           avg(seconds) / 86400 AS avg_transit, round_even(avg(seconds) / 8640, 0) / 10 AS shown
    FROM visits
    JOIN geo_area_centroids USING (level, place)
    WHERE lat IS NOT NULL AND lng IS NOT NULL
    GROUP BY cohort, role, level, place, lat, lng
)
SELECT * EXCLUDE (shown), item_cnt / 50 AS size,
       min(avg_transit) OVER layer AS cmin, avg(avg_transit) OVER layer AS cmax,
       printf('%s :%s | transit: %.1f | order: %d', level, place, shown, item_cnt) AS label
FROM places
WINDOW layer AS (PARTITION BY cohort, role, level)
