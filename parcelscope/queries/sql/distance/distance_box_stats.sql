-- uses: box_stats
SELECT * EXCLUDE (measure) FROM box_stats WHERE measure = 'distance_km'
