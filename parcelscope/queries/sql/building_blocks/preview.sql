-- uses: fact_order
SELECT * FROM fact_order QUALIFY row_number() OVER (ORDER BY order_id) <= 100
