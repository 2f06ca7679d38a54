-- uses: agg_review_score
SELECT review_score, canceled_value,
       100 * canceled_value::DOUBLE / nullif(sum(canceled_value) OVER (), 0) AS canceled_value_rate
FROM agg_review_score
