-- uses: latest_updates
WITH merged AS (
    SELECT *, NULL::BIGINT AS update_id FROM market_orders ANTI JOIN order_updates USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, received_at) FROM latest_updates
),
different AS (SELECT * EXCLUDE (update_id) FROM merged EXCEPT SELECT * FROM market_orders)
SELECT *,
       CASE WHEN order_id NOT IN (SELECT order_id FROM market_orders) THEN 'inserted'
            WHEN order_id IN (SELECT order_id FROM different) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM merged
