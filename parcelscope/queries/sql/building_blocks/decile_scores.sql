-- uses: dim_customer_rfm
SELECT customer_unique_id, recency, monetary, r_score, m_score FROM dim_customer_rfm
