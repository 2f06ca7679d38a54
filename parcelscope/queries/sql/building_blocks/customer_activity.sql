-- uses: dim_customer_rfm
SELECT customer_unique_id, recency, frequency, avg_review, avg_delivery FROM dim_customer_rfm
