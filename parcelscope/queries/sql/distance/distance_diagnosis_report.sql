-- uses: distance_share, median_distance, modal_distance_bin
SELECT cohort, item_cnt, measured, median_km, modal_lo, modal_hi, modal_items,
       limit_km, items_over, over_pct
FROM distance_share
LEFT JOIN median_distance USING (cohort)
LEFT JOIN modal_distance_bin USING (cohort)
