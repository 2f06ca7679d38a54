-- uses: attach_area_centroids, clean_delivered
WITH placed AS (
    SELECT clean_delivered.*, customer_state_lat, customer_state_lng,
           customer_city_lat, customer_city_lng
    FROM clean_delivered
    JOIN attach_area_centroids USING (order_id, order_item_id)
),
counts AS (
    SELECT cohort, count(is_slow) AS n_rows,
           {'type': lower(typeof(any_value(COLUMNS(placed.* EXCLUDE (is_slow))))),
            'filled': count(COLUMNS(placed.* EXCLUDE (is_slow)))} AS "\0"
    FROM (VALUES ('all', 0), ('slow', 1)) AS cohorts (cohort, least_slow)
    LEFT JOIN placed ON is_slow >= least_slow
    GROUP BY cohort
)
SELECT cohort, column_name,
       replace(replace(profile.type, 'varchar', 'string'), 'timestamp', 'timestamp_ntz') AS dtype,
       profile.filled AS non_null, n_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (cohort, n_rows)) INTO NAME column_name VALUE profile)
