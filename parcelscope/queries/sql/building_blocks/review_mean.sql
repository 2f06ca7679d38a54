SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY ALL
