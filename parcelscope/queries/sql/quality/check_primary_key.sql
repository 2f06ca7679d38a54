-- uses: fact_order
SELECT coalesce(sum(n), 0)::BIGINT AS rows_cnt, count(*) AS pk_cnt
FROM (SELECT count(*) AS n FROM fact_order GROUP BY order_id)
