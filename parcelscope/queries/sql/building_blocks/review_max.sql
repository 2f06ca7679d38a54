SELECT order_id, max(review_score) AS review_score FROM order_reviews GROUP BY ALL
