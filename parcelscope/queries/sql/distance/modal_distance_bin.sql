-- uses: distance_bin_counts
SELECT cohort, lo AS modal_lo, hi AS modal_hi, n AS modal_items
FROM distance_bin_counts
WHERE is_modal
