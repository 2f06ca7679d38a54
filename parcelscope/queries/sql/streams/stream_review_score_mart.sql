-- uses: agg_review_score
SELECT * FROM agg_review_score
