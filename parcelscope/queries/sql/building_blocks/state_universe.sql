-- uses: agg_state
SELECT state FROM agg_state
