-- uses: clean_delivered
WITH counts AS (
    SELECT role, state, count(*) AS item_cnt, sum(is_slow)::BIGINT AS slow_items
    FROM (SELECT 'seller' AS role, seller_state AS state, is_slow FROM clean_delivered
          UNION ALL SELECT 'customer', customer_state, is_slow FROM clean_delivered)
    WHERE state IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER ranked::INT AS state_rank,
       100 * item_cnt / sum(item_cnt) OVER whole AS share_pct,
       100 * sum(item_cnt) OVER ranked / sum(item_cnt) OVER whole AS cumulative_pct,
       100 * slow_items / nullif(sum(slow_items) OVER whole, 0) AS slow_share_pct,
       slow_share_pct - share_pct AS shift_pts
FROM counts
WINDOW whole AS (PARTITION BY role), ranked AS (PARTITION BY role ORDER BY item_cnt DESC, state)
