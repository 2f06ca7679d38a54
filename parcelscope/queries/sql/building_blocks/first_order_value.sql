-- uses: dim_customer_rfm
SELECT customer_unique_id, monetary FROM dim_customer_rfm
