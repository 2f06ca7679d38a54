-- uses: csv_rows
SELECT record_id, cell['review_id'] AS review_id, cell['order_id'] AS order_id,
       cell['review_score']::INT AS review_score,
       cell['review_comment_message'] AS review_comment_message,
       cell['review_answer_timestamp']::TIMESTAMP AS review_answer_timestamp
FROM csv_rows
WHERE source_name = 'order_reviews'
