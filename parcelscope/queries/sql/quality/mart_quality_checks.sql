-- uses: check_primary_key, check_multi_item_orders, check_reconciliation
-- uses: check_outliers, check_repeat_rate
SELECT rows_cnt, pk_cnt,
       (SELECT count(*) FROM check_multi_item_orders) AS multi_item_orders,
       (SELECT count(*) FROM market_orders ANTI JOIN customers USING (customer_id))
           AS orphan_orders,
       state_sum, fact_cust, bad_transit, null_ts, repeat_rate_pct
FROM check_primary_key
POSITIONAL JOIN check_reconciliation
POSITIONAL JOIN check_outliers
POSITIONAL JOIN check_repeat_rate
