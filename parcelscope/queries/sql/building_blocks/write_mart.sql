-- uses: fact_order
SELECT * FROM fact_order
