-- uses: stream_monthly_delivery
SELECT * EXCLUDE (orders) FROM stream_monthly_delivery
